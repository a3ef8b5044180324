"""Index entries made text by text."""

from pyspark.sql import functions as F

from quire.functions.analysis import analyze_text
from quire.operators.index import analysed_texts, build_prefix_postings, postings_from_text, postings_of_texts, prefix_postings_of_texts

# Made-up texts: repeats, accents, an empty and a null one, and one without a word.
TEXTS = [(1, "The dog runs, the dogs ran"), (2, "Café cafe CAFÉS"), (3, ""), (4, None), (5, "... !"), (6, "dog")]


def test_entries_hold_every_place_of_a_term(spark):
    expected = set()
    for i, text in TEXTS:
        words = analyze_text(text or "")
        expected |= {(w, i, words.count(w), len(words), tuple(p for p, x in enumerate(words) if x == w)) for w in words}
    got = postings_from_text(spark.createDataFrame(TEXTS, "id bigint, content string")).collect()
    assert len(got) == len(expected)
    assert {(r["term"], r["id"], r["tf"], r["dl"], tuple(r["positions"])) for r in got} == expected


def test_no_token_is_exchanged(spark):
    texts = spark.range(0, 100, 1, 16).select("id", F.lit("some words").alias("content"))
    assert "Exchange" not in postings_from_text(texts)._jdf.queryExecution().executedPlan().toString()


def test_prefix_entries_equal_those_grouped_from_terms(spark):
    texts = spark.createDataFrame(TEXTS, "id bigint, content string")
    words = analysed_texts(texts)
    assert {r["id"] for r in words.collect()} == {1, 2, 6}
    assert sorted(postings_of_texts(words).collect()) == sorted(postings_from_text(texts).collect())
    assert sorted(prefix_postings_of_texts(words).collect()) == sorted(build_prefix_postings(postings_from_text(texts)).collect())
