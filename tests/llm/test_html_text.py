"""Main text of pages built for the test."""

from __future__ import annotations

import numpy as np
import pytest

from peerlens.llm.html_text import Field, blocks, main_text

SCHEMA = "page_id long, url string, html string, text string"


def page(k: int) -> tuple[str, str]:
    title = f"Title {k} &amp; more"
    body = [f"Sentence number {i} of page {k}, which goes on for a while and then ends." for i in range(3 + k % 5)]
    html = (
        f"<html><head><title>{title}</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        f"<div class='ad'>Buy now, it is cheap.</div><article><h1>{title}</h1>{''.join(f'<p>{b}<br>\n  More.' for b in body)}</article>"
        f"<div class='comments'><p>I liked this very much, thank you for writing it.</p></div><footer>&copy; Site {k}</footer></body></html>"
    )
    return html, "\n".join([f"Title {k} & more", *(f"{b} More." for b in body)])


def test_held_out_pages_and_odd_pages(spark):
    pages = [page(k) for k in range(60)]
    unmarked = [(1000 + k, h.replace("article>", "div>"), t) for k, (h, t) in enumerate(pages[:10])]
    odd = [(2000, None, ""), (2001, "", ""), (2002, "<p", ""), (2003, "<article><p>Only &eacute;t&eacute; &#x41; here, unclosed and so on.", "Only été A here, unclosed and so on.")]
    rows = [(k, h, t) for k, (h, t) in enumerate(pages)] + unmarked + odd
    df = spark.createDataFrame([(i, "u", h, "clash") for i, h, _ in rows], SCHEMA)
    found = {r["page_id"]: r for r in main_text(df).collect()}
    assert {i: found[i]["text"] for i, _, _ in rows} == {i: t for i, _, t in rows}
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())
    assert main_text(df.where("false")).collect() == []


def test_blocks_keep_places():
    found = blocks("a<p>b <b>c</b><p>d<script>x<y</script><ul><li>e<li>f</ul><aside><div>g</div></aside>")
    assert [b[0] for b in found] == ["a", "b c", "d", "e", "f", "g"]


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<body>", ""])
def test_a_head_left_open_ends_where_the_text_starts(start):
    found = blocks(f"<html><head><meta charset=utf-8><title>t</title><noscript><p>n</p></noscript><style>s</style>\n{start}Text<p>More")
    assert [b[0] for b in found] == ["Text", "More"]


def test_formulas_stay_in_their_paragraph():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>"
    assert [b[0] for b in blocks(f"<article><p>So {formula} holds.</p></article>")] == ["So x=2 holds."]


@pytest.mark.parametrize("seed", range(5))
def test_decoding_finds_the_best_labels(seed):
    rng = np.random.default_rng(seed)
    field = Field(rng.standard_normal(3), rng.standard_normal((2, 2)))
    rows = rng.standard_normal((7, 3))

    def value(labels):
        return sum(g * y for g, y in zip(rows @ field.weights, labels)) + sum(field.steps[a, b] for a, b in zip(labels, labels[1:]))

    best = max((tuple(n >> k & 1 for k in range(7)) for n in range(128)), key=value)
    assert tuple(field.decode(rows).astype(int)) == best
