"""Personal data in texts, found by patterns and by labelers that vote.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  Looser patterns propose further spans: card numbers written next to
each other, phone numbers without a country code, spelt-out addresses, IPv6.
Six labelers, by pattern, checksum, gazetteer and context, vote on every
proposed span of the corpus.  Expectation-maximisation over the counted vote
patterns estimates how reliable each labeler is, and a span classifier trained
on the outcome decides which proposed spans to add.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.llm.tables import ready_workers

KINDS = ("email", "ip", "card", "phone")
LABELERS = 6
MIN_PROBABILITY = 0.5

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_LOOSE = (
    ("email", re.compile(r"(?<![\w.])\w[\w.+-]{0,63} ?[\[(] ?at ?[\])] ?\w[\w-]{0,62}(?: ?(?:\.|[\[(] ?dot ?[\])]) ?\w[\w-]{0,62}){1,4}")),
    ("ip", re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])")),
    ("phone", re.compile(r"(?<![\w+.-])(?:00[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])")),
)
# First digits of the large card issuers.
_ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "62")
# Words that stand near such data, and words that stand near other numbers, in the corpus languages.
_NEAR = {
    "email": ("mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "host", "server", "address", "login"),
    "card": ("card", "visa", "credit", "tarjeta", "carte", "karte"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "anruf", "llam"),
}
_OTHER = re.compile(r"(?:isbn|version|order|invoice|sku|=|#|\bv)\W*$", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the digits' checksum is right."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all sure matches, sorted; kinds are indices into KINDS."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and _LOCAL.match(text, start - 1):
            start -= 1
        host = _DOMAIN.match(text, at + 1) if start < at else None
        if host:
            last = host.end()
            found.append((start, 0, last))
        else:
            last = at + 1
        at = text.find("@", last)
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split(".")))]
        for m in _CARD.finditer(text):
            number = _digits(m[0]) if m.end() - m.start() >= 12 else ""
            if 12 <= len(number) <= 19 and luhn(number):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def proposed_spans(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further spans that may be personal data; none overlaps a strict one or another."""
    found = []
    if "(at" in text or "[at" in text or "( at" in text or "[ at" in text:
        found += [(m.start(), 0, m.end()) for m in _LOOSE[0][1].finditer(text)]
    if _DIGIT.search(text):
        found += [(m.start(), KINDS.index(k), m.end()) for k, p in _LOOSE[1:] for m in p.finditer(text)]
        for m in _CARD.finditer(text):
            if m.end() - m.start() > 19:  # several numbers written next to each other
                found += [(m.start() + n.start(), 2, m.start() + n.end()) for n in re.finditer(r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}", m[0])]
    kept, end = [], 0
    taken = iter([*strict, (len(text) + 1, 0, len(text) + 1)])
    other = next(taken)
    for span in sorted(found):
        while other[2] <= span[0]:
            other = next(taken)
        if span[0] >= end and span[2] <= other[0]:
            kept.append(span)
            end = span[2]
    return kept


def votes(text: str, start: int, kind: int, end: int) -> tuple[int, ...]:
    """Each labeler's vote on a span: 0 against, 1 abstains, 2 for."""
    span, name = text[start:end], KINDS[kind]
    number = _digits(span)
    before = text[max(0, start - 30) : start]
    strict = [m[1] for m in strict_spans(span)]
    if name == "card":
        checked, listed = luhn(number), number.startswith(_ISSUERS)
    elif name == "phone":
        checked, listed = 9 <= len(number) <= 15, number[-10:-9] not in ("0", "1")
    elif name == "ip":
        checked, listed = True, not span.startswith(("0.", "255."))
    else:
        checked, listed = "@" in span or "dot" in span, bool(re.search(r"(?:com|org|net|edu|gov|io|de|fr|es)$", span.rstrip(")] ").lower()))
    near = any(w in before.lower() for w in _NEAR[name])
    glued = before[-1:].isalnum() or text[end : end + 1].isalnum()
    return (
        2 if kind in strict else 1,
        2 if checked else 0,
        2 if listed else 0,
        2 if near else 1,
        0 if glued else 2,
        0 if _OTHER.search(before) else 1,
    )


def _code(kind: int, sure: bool, ballot: tuple[int, ...]) -> int:
    """Kind, whether a strict pattern found it, and the votes, as one number."""
    code = 2 * kind + sure
    for vote in ballot:
        code = 3 * code + vote
    return code


def _ballots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each vote pattern occurs in this part of the corpus."""
    seen: Counter[int] = Counter()
    for batch in batches:
        for value in batch.column("text"):
            text = value.as_py() or ""
            strict = strict_spans(text)
            seen.update(_code(k, True, votes(text, s, k, e)) for s, k, e in strict)
            seen.update(_code(k, False, votes(text, s, k, e)) for s, k, e in proposed_spans(text, strict))
    yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.int32()), pa.array(seen.values(), pa.int64())], ["code", "n"])


def fit(documents: DataFrame, min_probability: float = MIN_PROBABILITY) -> frozenset[int]:
    """The vote patterns whose spans are taken as personal data.

    All spans of all documents count.  What reaches the driver is one count
    for each vote pattern, 5,832 at most.
    """
    counted = documents.select("text").mapInArrow(_ballots, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    if not counted:
        return frozenset()
    codes = np.array([r["code"] for r in counted])
    weight = np.array([float(r["n"]) for r in counted])
    ballots = np.stack([codes // 3**k % 3 for k in range(LABELERS - 1, -1, -1)], axis=1)
    kinds, sure = codes // 3**LABELERS // 2, codes // 3**LABELERS % 2 == 1
    truth = estimate_truth(ballots, weight, sure)
    chance = classify_spans(ballots, kinds, truth, weight)
    return frozenset(int(c) for c, p in zip(codes, chance) if p >= min_probability)


def estimate_truth(ballots: np.ndarray, weight: np.ndarray, sure: np.ndarray, steps: int = 100) -> np.ndarray:
    """Probability that spans with each vote pattern are real, by expectation-maximisation.

    Starts from the majority vote; spans of the strict patterns are known to
    be real.  Every labeler has its own chances of each vote on real and on
    other spans, smoothed by prior votes that trust it mildly.
    """
    truth = np.clip(0.5 + (ballots - 1).sum(axis=1) / (2 * LABELERS), 0.05, 0.95)
    prior = np.array([[3.0, 2.0, 1.0], [1.0, 2.0, 3.0]])  # votes 0, 1, 2 on other and on real spans
    for _ in range(steps):
        truth = np.where(sure, 1.0, truth)
        belief = np.stack([1 - truth, truth])
        share = np.log((belief @ weight + 1) / (weight.sum() + 2))[:, None]
        for k in range(LABELERS):
            tally = np.stack([belief @ (weight * (ballots[:, k] == v)) for v in range(3)], axis=1) + prior
            share = share + np.log(tally / tally.sum(axis=1, keepdims=True))[:, ballots[:, k]]
        truth = 1 / (1 + np.exp(np.clip(share[0] - share[1], -50, 50)))
    return np.where(sure, 1.0, truth)


def classify_spans(ballots: np.ndarray, kinds: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression from kind and votes to the estimated truth, weighted by counts."""
    design = np.column_stack([kinds[:, None] == np.arange(4), *(ballots[:, [k]] == np.arange(3) for k in range(LABELERS))]).astype(float)
    share = np.sqrt(weight) / np.sqrt(weight).sum()  # frequent patterns don't silence rare ones
    line = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        bend = (design * (share * (p * (1 - p) + 1e-4))[:, None]).T @ design + 1e-3 * np.eye(len(line))
        line -= np.linalg.solve(bend, design.T @ (share * (p - truth)) + 1e-3 * line)
    return 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))


def find_spans(text: str, accepted: frozenset[int]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The strict spans, and all spans with those that the classifier adds."""
    strict = strict_spans(text)
    added = [s for s in proposed_spans(text, strict) if _code(s[1], False, votes(text, *s)) in accepted]
    return strict, sorted(strict + added)


def spelled(spans: list[tuple[int, int, int]]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def _report(accepted: frozenset[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, every = [], []
            for text in batch.column("text"):
                base, spans = find_spans(text.as_py() or "", accepted)
                strict.append(base)
                every.append(spans)
            counts = [pa.array([sum(s[1] == k for s in spans) for spans in strict], pa.int64()) for k in range(4)]
            digests = [hashlib.sha256(spelled(s).encode()).hexdigest() for s in strict]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(digests, pa.string()), pa.array(map(spelled, every), pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    return run


def personal_data(documents: DataFrame) -> DataFrame:
    """Where personal data stands in each document.

    Returns ``doc_id``, how many e-mail addresses, IP addresses, card and
    phone numbers the strict patterns find, ``base_sha256`` (digest of those
    spans) and ``spans`` (these and the added ones as ``kind:start:end`` in
    code points, comma-joined).  A null text counts as empty; a text without
    such data gives zeros and an empty string; repeated rows get equal rows;
    other columns are ignored.
    """
    ready_workers(documents.sparkSession)
    accepted = fit(documents)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _report(accepted), f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans give one mark."""
    parts, last = [], 0
    for start, kind, end in spans:
        if start >= last:
            parts += [text[last:start], f"<{KINDS[kind]}>"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with all personal data replaced by marks such as ``<email>``.

    All rows and columns stay; a null text stays null.
    """
    ready_workers(documents.sparkSession)
    accepted = fit(documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else masked(t, find_spans(t, accepted)[1]) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    return documents.mapInArrow(run, documents.schema)
