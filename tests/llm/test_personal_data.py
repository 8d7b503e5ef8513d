"""Personal data spans against the plain patterns; all data here is made up for the test."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from peerlens.llm.personal_data import estimate_truth, luhn, mask_personal_data, personal_data, strict_spans

SCHEMA = "doc_id long, text string, spans string"
TEXTS = [
    "write to ann.lee+x@mail.example.com, or a@b@c.org. or @x.com",
    "from 10.0.0.1.5 and 999.1.1.1 and 1.2.3.4 v1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111 4111111111111111 end",
    "call +1 (743) 555-3824 now or +12 or +1-2-3-4-5-6-7-8-9.",
    "call 743-555-3824 today", "é +49 (30) 123456 ü@x.de", None, "", "1" * 5000, "nothing at all", "@" * 50, "a" * 3000 + "@", "+1" * 40,
    "0" * 5000 + ".0.0.1",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, (name, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            good = {
                "email": True, "ip": name == "ip" and all(re.fullmatch("0*([0-9]|[0-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])", p) for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
            }
            if good[name]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


@pytest.mark.parametrize("text", [t for t in TEXTS if t is not None])
def test_strict_spans_equal_the_patterns(text):
    assert strict_spans(text) == plain(text)


def test_reports_and_masks(spark):
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(TEXTS)], SCHEMA)
    found = {r["doc_id"]: r for r in personal_data(docs).collect()}
    for i, text in enumerate(TEXTS):
        spans = [f"{list(PATTERNS)[k]}:{s}:{e}" for s, k, e in plain(text or "")]
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(found[i]["spans"].split(","))
    assert found[2]["spans"].count("card") == 3  # both numbers written next to each other
    masked = {r["doc_id"]: r for r in mask_personal_data(docs).collect()}
    assert masked[3]["text"] == "call <phone> now or +12 or <phone>." and masked[6]["text"] is None and masked[3]["spans"] == "c"
    assert masked[9]["text"] == "nothing at all"
    assert personal_data(docs.where("false")).collect() == []


def test_estimated_reliabilities_recover_the_truth():
    rng = np.random.default_rng(0)
    real = rng.random(5000) < 0.4
    ballots = np.stack([np.where(rng.random(5000) < right, 2 * real, 2 * ~real) for right in (0.9, 0.85, 0.8, 0.7, 0.6, 0.55)], axis=1)
    truth = estimate_truth(ballots, np.ones(5000), np.zeros(5000, bool))
    assert ((truth > 0.5) == real).mean() > ((ballots.sum(axis=1) > 6) == real).mean()
