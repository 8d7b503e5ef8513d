"""Source mix: marginal shares of the fitted weights, and the sample drawn with them."""

from __future__ import annotations

from collections import Counter

from peerlens.llm.mixing import mix_to_targets, sample_to_targets

SCHEMA = "doc_id long, text string, lang string, source string, weight string"


def test_expected_shares_meet_the_targets(spark):
    rows = [(i, "word " * (1 + i % 7), "en" if i % 3 else "de", "big" if i % 10 < 7 else f"s{i % 3}", "c") for i in range(6000)]
    rows += [(6001, None, None, None, "c"), (6002, "", "en", "big", "c")]
    targets = {"lang": {"en": 0.5, "de": 0.5}}
    found = mix_to_targets(spark.createDataFrame(rows, SCHEMA), targets, power=0.5).collect()
    assert len(found) == len(rows)
    expected, drawn, natural = Counter(), Counter(), Counter()
    for r in found:
        natural[r["source"]] += r["tokens"]
        for value in (r["source"], r["lang"]):
            expected[value] += r["tokens"] * r["probability"]
            drawn[value] += r["tokens"] * r["kept"]
    whole = expected["en"] + expected["de"]
    assert abs(expected["en"] / whole - 0.5) < 1e-3
    roots = {s: natural[s] ** 0.5 for s in ("big", "s0", "s1", "s2")}
    assert all(abs(expected[s] / whole - r / sum(roots.values())) < 1e-3 for s, r in roots.items())
    assert all(abs(drawn[v] - expected[v]) < 0.1 * expected[v] + 50 for v in expected)
    assert all(r["kept"] for r in found if r["doc_id"] > 6000)
    sample = sample_to_targets(spark.createDataFrame(rows, SCHEMA), targets, power=0.5)
    kept = {r["doc_id"] for r in found if r["kept"]}
    assert sorted(sample.collect()) == sorted(r for r in rows if r[0] in kept)
    assert mix_to_targets(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_tiny_cell_does_not_thin_out_the_others(spark):
    rows = [(i, "word " * 50, "en" if i % 3 else "de", f"s{i % 4}", "c") for i in range(4000)]
    rare = (9000, "word " * 5, "xx", "new", "c")

    def kept(share, *more):
        found = mix_to_targets(spark.createDataFrame([*rows, *more], SCHEMA), share=share).collect()
        assert all(r["probability"] == 1 for r in found if r["doc_id"] == 9000)
        return sum(r["tokens"] * r["probability"] for r in found) / sum(r["tokens"] for r in found)

    assert abs(kept(None, rare) - kept(None)) < 0.01
    assert all(abs(kept(share, rare) - share) < 1e-6 for share in (0.4, 0.97, 1.0))
