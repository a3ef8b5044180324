"""Corrected queries, alerts and page search on small inputs made up for the test."""

import datetime as dt
import random

from quire.operators.matching import SearchIndex
from quire.operators.spelling import closest_words
from quire.plans.query_syntax import wanted_words
from quire.plans.suggest import suggest_queries


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_closest_words_equal_brute_force(spark):
    rng = random.Random(3)

    def words(n):
        return list({"".join(rng.choices("abcé", k=rng.choice([1, 2, 3, 4, 5, 6, 7, 9]))) for _ in range(n)})

    known = {w: rng.randint(1, 3) for w in words(150)} | {"x" * 3000: 1}
    asked = words(150) + ["x" * 2999 + "y", "zzzzzzzz"]
    want = {}
    for word in asked:
        near = [(edits(word, t), -n, t) for t, n in known.items() if abs(len(t) - len(word)) <= 2]
        near = [x for x in near if x[0] <= 2]
        if near:
            want[word] = min(near)[2]
    found = closest_words(spark.createDataFrame([(w,) for w in asked], "word string"),
                          spark.createDataFrame(list(known.items()), "token string, texts bigint"))
    assert {r["word"]: r["correction"] for r in found.collect()} == want
    assert "zzzzzzzz" not in want and "x" * 2999 + "y" in want


def test_wanted_words():
    def words(query):
        return [query[w["start"]:w["start"] + w["length"]] for w in wanted_words(query)]

    assert words('one "two, thrée" AND ^four NOT (five OR six) OR NEAR(seven "eight nine", 3)') == [
        "one", "two", "thrée", "four", "seven", "eight", "nine"]
    assert words('pre* "a b" * a + b') == ["a", "b"]
    assert words('"say ""hello"" to" me') == ["say", "hello", "to", "me"]


TEXTS = [(1, "The galaxies and the planets"), (2, "Planets of a small galaxy"), (3, "Café on the planet"), (4, None), (5, "only a comet here")]


def test_suggestions_replace_unknown_words_in_place(spark):
    texts = spark.createDataFrame(TEXTS, "id bigint, content string")
    catalog = texts.select("id").where("id < 5")
    asked = ["plnets", "PLÁNTES  AND  (galxies)", '"the planest"', "planets", "plnets NOT cmet", "plnets AND xyzzyx", "xyzzyx", "comt", "galxi*", "plnets AND", "", "comet"]
    got = suggest_queries(spark.createDataFrame([(q,) for q in asked + asked[:2]], "qkey string"), catalog, texts, SearchIndex.from_text(texts))
    assert {r["query"]: (r["suggestion"], r["matches"]) for r in got.collect()} == {
        "plnets": ("planets", 3),
        "PLÁNTES  AND  (galxies)": ("planets  AND  (galaxies)", 2),
        '"the planest"': ('"the planet"', 2),
        "plnets NOT cmet": ("planets NOT cmet", 3),
        "plnets AND xyzzyx": ("planets AND xyzzyx", 0),
        "comt": ("comet", 0),
    }
    assert got.count() == 6
