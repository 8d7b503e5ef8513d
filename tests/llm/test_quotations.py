"""Reply order of messages that quote each other (all invented for the test)."""

from __future__ import annotations

from peerlens.llm.quotations import reply_threads

SCHEMA = "conv_id long, turn long, role string, text string, thread string"


def test_replies_and_threads(spark):
    rows = [
        (1, 0, "user", "How do  I start?\nThanks"),
        (1, 1, "assistant", "> how do I start?\nPress the button."),
        (1, 2, "user", ">> How do I start?\n> Press the button.\nIt is stuck."),
        (1, 3, "user", "Another question"),
        (1, 4, "assistant", "> Nobody wrote this\nHello"),
        (1, 5, "assistant", "> Another question\n>\n> \nAnother answer"),
        (2, 0, "user", "> It is stuck.\nelsewhere"),
        (2, 1, "user", None),
        (2, 2, "user", ""),
        (2, 2, "user", ""),
        (None, 1, "user", "x"),
    ]
    found = {(r[0], r[1]): tuple(r)[2:] for r in reply_threads(spark.createDataFrame([(*r, "t") for r in rows], SCHEMA)).collect()}
    assert found == {
        (1, 0): ("user", None, 0, "How do  I start?\nThanks"),
        (1, 1): ("assistant", 0, 0, "Press the button."),
        (1, 2): ("user", 1, 0, "It is stuck."),
        (1, 3): ("user", None, 3, "Another question"),
        (1, 4): ("assistant", None, 4, "Hello"),
        (1, 5): ("assistant", 3, 3, "Another answer"),
        (2, 0): ("user", None, 0, "elsewhere"),
        (2, 1): ("user", None, 1, None),
        (2, 2): ("user", None, 2, ""),
    }


def test_long_chain_and_empty_table(spark):
    chain = [(1, t, "user", f"> line {t - 1}\nline {t}", "") for t in range(40)]
    assert {r["thread"] for r in reply_threads(spark.createDataFrame(chain, SCHEMA)).collect()} == {0}
    assert reply_threads(spark.createDataFrame([], SCHEMA)).collect() == []
