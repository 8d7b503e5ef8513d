"""Main text of web pages, by a conditional random field over their text blocks.

A page becomes the sequence of its leaf blocks.  Each block is described by the
elements it stands in and by its text.  A linear-chain conditional random field
labels the blocks as main text or not, and Viterbi decoding finds the best
labels for the whole page.

Pages that mark their article with an ``article`` or ``main`` element label
themselves for training.  So that the field doesn't rely on that element, half
of the training pages lose it, and paragraphs are put again into places such as
comments and sidebars, labelled as not main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.session import ship_package

# Pages that the field is trained on, at most; a page gives the first TRAINING_BLOCKS blocks.
SAMPLE_PAGES, TRAINING_BLOCKS = 400, 60

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SILENT = frozenset(
    "script style noscript template title head svg iframe object canvas select option textarea button "
    "annotation annotation-xml mphantom".split()
)
# What can stand in a head; anything else ends it.
_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr "
    "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
    "msub msubsup msup mtable mtd mtext mtr munder munderover semantics annotation annotation-xml".split()
)
# Elements that a new block closes when they are still open.
_SELF_CLOSING = {"p": None, "li": "li", "dt": "dt", "dd": "dd", "tr": "tr", "td": "td", "th": "th"}
# What an element's name, class, id or role says about its place.
_PLACES = {
    "menu": r"nav|menu|breadcrumb|pagination|pager|toolbar",
    "header": r"^header|masthead|banner|site-?head",
    "footer": r"foot|copyright|colophon",
    "side": r"^aside|side-?bar|related|recommend|widget|complementary|popular",
    "comment": r"comment|disqus|repl(?:y|ies)|discussion",
    "advert": r"^ads?$|^ads?[-_]|[-_]ads?$|advert|sponsor|promo",
    "notice": r"cookie|consent|notice|alert|popup|modal|dialog|subscribe|newsletter|gdpr|paywall",
    "form": r"^form|^fieldset|search|login|signup",
    "share": r"share|social|follow",
    "article": r"^article|^main|content|^post$|entry|story",
}
_PLACE_NAMES = tuple(_PLACES)
_PLACE = [re.compile(p, re.IGNORECASE) for p in _PLACES.values()]
_SPACE = re.compile(r"\s+")
_TEXT_FEATURES = 8
FEATURES = len(_PLACES) + 4 + _TEXT_FEATURES
_ARTICLE = _PLACE_NAMES.index("article")


class _Blocks(HTMLParser):
    """Collects (text, places, tag, length of linked text) of every leaf block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, frozenset[int], str, int]] = []
        self._open: list[tuple[str, frozenset[int]]] = []
        self._parts: list[str] = []
        self._linked = self._links = self._silent = 0

    def _flush(self) -> None:
        text = _SPACE.sub(" ", "".join(self._parts)).strip()
        if text:
            tag = next((t for t, _ in reversed(self._open) if t not in _INLINE), "")
            self.found.append((text, self._open[-1][1] if self._open else frozenset(), tag, self._linked))
        self._parts, self._linked = [], 0

    def _pop(self) -> None:
        tag, _ = self._open.pop()
        self._silent -= tag in _SILENT
        self._links -= tag == "a"

    def _end_head(self) -> None:
        """End a head that was left open."""
        while any(t == "head" for t, _ in self._open):
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (tag not in _HEAD and self._open and self._open[-1][0] == "head"):
            self._end_head()
        if tag == "br":
            self._parts.append(" ")
        if tag not in _INLINE:
            self._flush()
            self._close_unclosed(tag)
        if tag in _VOID:
            return
        places = set(self._open[-1][1]) if self._open else set()
        names = [tag, *(n for k, v in attrs if k in ("class", "id", "role") and v for n in v.split())]
        if tag not in ("html", "body"):
            places |= {i for i, p in enumerate(_PLACE) if any(map(p.search, names))}
        self._open.append((tag, frozenset(places)))
        self._silent += tag in _SILENT
        self._links += tag == "a"

    def _close_unclosed(self, tag: str) -> None:
        """End a paragraph before the next block, and a list item or cell before its like."""
        for depth in range(len(self._open) - 1, -1, -1):
            name = self._open[depth][0]
            if name in _SELF_CLOSING and _SELF_CLOSING[name] in (None, tag):
                while len(self._open) > depth:
                    self._pop()
                return
            if name not in _INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._flush()
        if any(t == tag for t, _ in self._open):
            while self._open[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1][0] == "head" and not data.isspace():
            self._end_head()
        if not self._silent:
            self._parts.append(data)
            self._linked += len(data) if self._links else 0

    def close(self) -> None:
        super().close()
        self._flush()


def blocks(html: str | None) -> list[tuple[str, frozenset[int], str, int]]:
    """The leaf blocks of a page in order; scripts, styles and form controls give none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    return parser.found


def features(found: list[tuple[str, frozenset[int], str, int]]) -> np.ndarray:
    """A row of 0/1 features for each block: its places, kind of element and text."""
    rows = np.zeros((len(found), FEATURES), np.float32)
    for row, (text, places, tag, linked) in zip(rows, found):
        row[list(places)] = 1
        size = len(text)
        row[len(_PLACES) :] = (
            tag == "p", tag in ("h1", "h2", "h3", "h4", "h5", "h6"), tag in ("li", "td", "dd", "dt"), tag in ("pre", "blockquote"),
            1, size < 20, size > 80, size > 300, text[-1] in ".!?:…”\"", linked * 2 > size, "©" in text, "|" in text,
        )
    return rows


class Field:
    """A linear-chain conditional random field with two labels, 1 for main text."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights, steps

    def decode(self, rows: np.ndarray) -> np.ndarray:
        """The most probable labels, by Viterbi's algorithm."""
        gains = (rows @ self.weights).tolist()
        (stay0, enter), (leave, stay1) = self.steps.tolist()
        zero = one = 0.0
        back = []
        for at, gain in enumerate(gains):
            if at:
                back.append((one + leave > zero + stay0, one + stay1 >= zero + enter))
                zero, one = max(zero + stay0, one + leave), max(zero + enter, one + stay1)
            one += gain
        labels = [one >= zero]
        for pair in reversed(back):
            labels.append(pair[labels[-1]])
        return np.array(labels[::-1][: len(gains)], bool)


def train(pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 150, rate: float = 0.5) -> Field:
    """Fit the field to labelled pages by gradient ascent on their conditional likelihood."""
    longest = max(len(y) for _, y in pages)
    rows = np.zeros((longest, len(pages), FEATURES), np.float32)
    labels = np.zeros((longest, len(pages)), np.int64)
    there = np.zeros((longest, len(pages)), bool)
    for k, (x, y) in enumerate(pages):
        rows[: len(y), k], labels[: len(y), k], there[: len(y), k] = x, y, True
    weights, steps = np.zeros(FEATURES), np.zeros((2, 2))
    squares, step_squares = np.full(FEATURES, 1e-8), np.full((2, 2), 1e-8)
    total = there.sum()
    pairs = there[1:]
    seen = np.array([[((labels[:-1] == a) & (labels[1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(rounds):
        gain = np.stack([np.zeros(there.shape), rows @ weights], axis=-1) * there[..., None]
        before, after = np.zeros_like(gain), np.zeros_like(gain)
        before[0] = gain[0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(before[t - 1][:, :, None] + steps, axis=1) + gain[t]
            before[t] = np.where(there[t][:, None], step, before[t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(steps + (gain[t + 1] + after[t + 1])[:, None, :], axis=2)
            after[t] = np.where(there[t + 1][:, None], step, after[t + 1])
        whole = np.logaddexp.reduce(before[-1], axis=-1)
        chance = np.exp(before + after - whole[:, None])[..., 1]
        joint = np.exp(before[:-1, :, :, None] + steps + (gain + after)[1:, :, None, :] - whole[:, None, None]) * pairs[..., None, None]
        slope = np.einsum("tpf,tp->f", rows, (labels - chance) * there) / total - 1e-4 * weights
        step_slope = (seen - joint.sum(axis=(0, 1))) / total - 1e-4 * steps
        squares += slope**2
        step_squares += step_slope**2
        weights += rate * slope / np.sqrt(squares)
        steps += rate * step_slope / np.sqrt(step_squares)
    return Field(weights, steps)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(blocks(h.as_py())[:TRAINING_BLOCKS]).astype(np.uint8).tobytes() for h in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(rows, pa.binary())], ["page_id", "rows"])


def labelled(rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A page's features with labels from its article element, changed as the module says."""
    other = [i for i in range(len(_PLACES)) if i != _ARTICLE]
    labels = (rows[:, _ARTICLE] == 1) & ~rows[:, other].any(axis=1)
    rows = rows.copy()
    copied = rows[labels][:6]
    if len(copied):
        place = rng.choice(other)
        moved = copied[rng.integers(0, len(copied), rng.integers(1, 5))].copy()
        moved[:, place] = 1
        at = rng.choice([0, len(rows), int(np.flatnonzero(labels)[-1]) + 1])
        rows = np.insert(rows, at, moved, axis=0)
        labels = np.insert(labels, at, np.zeros(len(moved), bool))
    if rng.random() < 0.5:
        rows[:, _ARTICLE] = 0
    return rows, labels.astype(np.int64)


def fit(pages: DataFrame, sample_pages: int = SAMPLE_PAGES, seed: int = 0) -> Field:
    """Train on at most ``sample_pages`` pages that mark their article, drawn by a hash of the id.

    Without such pages, text outside of menus, footers and the like counts as main text.
    """
    marked = pages.where(F.col("html").rlike("<(article|main)[ >]")).select("page_id", F.xxhash64("page_id", F.lit(seed)).alias("draw"))
    drawn = marked.orderBy("draw", "page_id").limit(sample_pages).select("page_id").distinct()
    found = pages.select("page_id", "html").join(F.broadcast(drawn), "page_id").mapInArrow(_described, "page_id long, rows binary")
    rng = np.random.default_rng(seed)
    rows = [np.frombuffer(r["rows"], np.uint8).reshape(-1, FEATURES) for r in sorted(found.collect(), key=lambda r: r["page_id"])]
    known = [labelled(r, rng) for r in rows if len(r)]
    if not any(y.any() for _, y in known):
        weights = np.zeros(FEATURES)
        weights[: len(_PLACES)] = -4
        weights[_ARTICLE], weights[len(_PLACES) + 4] = 2, 1
        return Field(weights, np.zeros((2, 2)))
    return train(known)


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Returns ``page_id``, ``url``, ``text`` (the main blocks in page order, one
    a line, white space inside a block as one space) and ``n_chars``.  A null,
    empty or textless page gives an empty text; broken and unclosed markup is
    read as far as it goes; repeated rows each get a row; other columns are
    ignored.
    """
    ship_package(pages.sparkSession)
    field = fit(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column("html"):
                found = blocks(html.as_py())
                chosen = field.decode(features(found))
                texts.append("\n".join(b[0] for b, keep in zip(found, chosen) if keep))
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
