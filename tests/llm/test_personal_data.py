"""Identifiers in texts against plain expressions.  All addresses and numbers are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from quire.llm import pii


def luhn(digits):
    return sum(sum(divmod(int(d) * 2, 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), order, kind, m.end()) for order, (kind, pattern, fits) in enumerate(kinds) for m in re.finditer(pattern, text) if fits(m)]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_identifiers_equal_plain_expressions(spark):
    rng = random.Random(1)
    parts = ["4111111111111111", "4111 1111 1111 1111", "@", "mail.example", "a.b", ".", "..", "+1 (619) 555-0053", "1.2.3.4", "300.1.1.1", " ", " ", "-", "é😀", "+", "12", "7", ",", "x"]
    texts = ["write to 4111111111111111@mail.example", None, "", "1 " * 40_000, "a@b.example, " * 3_000, "+" + "1" * 5_000, "9" * 5_000]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.find_personal_data(rows).select("doc_id", pii.listed(F.filter("spans", lambda s: s["kind"] != pii.TERM)).alias("spans"))
    got = {r["doc_id"]: r["spans"] for r in found.collect()}
    assert got[0] == "email:9:38,card:9:25" and len(got) == len(texts)
    assert got == {i: plain(t or "") for i, t in enumerate(texts)}


def test_rare_words_of_near_copies_are_not_listed_text_by_text(spark):
    # Made-up near copies: 40 texts that differ in one number, with ten words beside the same address.
    words = " ".join(f"rare{c}" for c in "abcdefghij")
    copies = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit(f"{words} a@b.example "), "id").alias("text"))
    others = spark.range(100, 900).select(F.col("id").alias("doc_id"), F.concat(F.lit("plain text "), "id").alias("text"))
    docs = copies.union(others).withColumn("key", F.xxhash64("text"))
    sought = spark.createDataFrame([(w,) for w in words.split()], "term string")
    assert pii._seen(docs.where("doc_id < 40"), sought).count() == 40
    found = pii.find_personal_data(docs.where("doc_id > 0").union(spark.createDataFrame([(0, "only rarec here", 0)], docs.schema)))
    assert found.where("doc_id = 0").first()["sanitized"] == "only [TERM] here"
