"""Personal data: fixed patterns against their plain definition, and what the trees add. All examples are made up."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tractpanel.llm import jobs
from tractpanel.llm import personal_data as pd
from tractpanel.llm.boosting import BoostedTrees

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def fits(kind: str, found: str) -> bool:
        digits = [int(d) for d in re.sub("[^0-9]", "", found)]
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if fits(k, m[0])]


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="a_@@..-+ (01259é", max_size=60) | st.from_regex(r"([0-9]{4}[ -]?){4}[0-9]?", fullmatch=True))
def test_patterns_are_the_plain_ones(text):
    assert pd.pattern_spans(text) == plain_spans(text)


CARD, CARD_2 = "4539 1488 0343 6467", "6011000990139424"


@pytest.fixture(scope="module")
def model(spark):
    rng = np.random.default_rng(7)
    texts = []
    for i in range(400):
        a, b, c = rng.integers(100, 999, 3)
        texts += [
            f"Write to user{i}@mail.example.com or call +1 ({a}) {b}-{c}4 today",
            f"Paid with {CARD} from 10.{a % 255}.3.{b % 255} on 2021-0{1 + i % 9}-1{i % 9}",
            f"Order {a}{b}{c}{a}{b}7, version {i}.{a}.{b}, meet at home.Then {a} {b} {c} apples at noon",
        ]
    return pd.fit_personal_data(spark.createDataFrame([(t,) for t in texts] + [(None,), ("",)], "text string"))


def test_the_trees_add_other_forms(model):
    def added(text):
        return [(k, text[a:b]) for k, a, b, fixed in pd.all_spans(text, model) if not fixed]

    assert added("Write to jane at mail dot example dot com now") == [("email", "jane at mail dot example dot com")]
    assert added(f"Paid with {CARD} {CARD_2} twice") == [("card", CARD), ("card", CARD_2)]
    assert added("or call (377) 555-0271 today") == [("phone", "(377) 555-0271")]
    assert added("Order 1234567812345678 came at noon, 12 of 2021-03-14") == []


def test_found_and_redacted(spark, model):
    rows = [(1, f"a@b.example {CARD}"), (2, None), (3, ""), (3, ""), (4, "nothing")]
    df = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 AS kind", "'x' AS personal")
    got = {r["doc_id"]: [tuple(s) for s in r["personal"]] for r in pd.find_personal_data(df, model).collect()}
    assert got == {1: [("email", 0, 11, True), ("card", 12, 31, True)], 2: [], 3: [], 4: []}
    clean = [r["text"] for r in pd.redact_personal_data(df, model).orderBy("doc_id").collect()]
    assert clean == ["[email] [card]", None, "", "", "nothing"]


def test_nothing_known_nothing_learned(spark):
    for texts in ([], ["12 34 56 78 90", "words"]):
        blank = pd.fit_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"))
        assert pd.all_spans("call (377) 555-0271 or a@b.example", blank) == [("email", 23, 34, True)]


def test_every_text_teaches(spark):
    addresses = spark.range(25_000).selectExpr("concat('a', id, '@b.example') AS text")
    rows = pd.labelled_spans(addresses).collect()
    assert sum(r["count"] for r in rows) == 4 * 25_000 and len(rows) < 100 and all(r["y"] for r in rows)


def test_long_texts_take_linear_time(model):
    start = time.perf_counter()
    for text in ("a" * 400_000, "1" * 400_000, "1 " * 100_000, "a@" * 200_000, "+1 (" * 100_000, "12.34." * 50_000, " at " * 100_000):
        pd.all_spans(text, model)
    assert time.perf_counter() - start < 120


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((2000, 4))
    y = ((x[:, 1] > 0.5) == (x[:, 3] > 0.3)).astype(float)
    trees = BoostedTrees(x[:1500], y[:1500])
    assert ((trees.score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95


def test_job_counts_fixed_finds(spark, small_dir):
    rows = {r["doc_id"]: r for r in jobs.document_personal_data(spark, small_dir).collect()}
    for d in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect():
        want = plain_spans(d["text"] or "")
        r = rows[d["doc_id"]]
        assert [r[f"n_{k}"] for k in pd.KINDS] == [sum(s[0] == k for s in want) for k in pd.KINDS]
        assert {f"{k}:{a}:{b}" for k, a, b in want} <= set(r["spans"].split(","))
