"""The known word closest to a mistyped one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.analysis import folded_tokens
from quire.operators.index import spread

MAX_EDITS = 2


def word_counts(doc_text: DataFrame) -> DataFrame:
    """(token, texts): every folded token with the number of texts that hold it."""
    texts = spread(doc_text.select("content").where(F.col("content").isNotNull()))
    tokens = texts.select(F.explode(F.array_distinct(folded_tokens("content"))).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("texts"))


def closest_words(words: DataFrame, known: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """(word, correction): the ``known`` token (token, texts) that takes the fewest edits, for each distinct word that has one.

    An edit inserts, deletes or replaces one code point.  Ties go to the token in more texts, then to the first by code point.

    Tokens are cut into one piece more than there are edits.  One piece of a close token thus stands unchanged in the word, at
    most ``max_edits`` places away, so an equi-join on pieces finds every close token and few others.
    """
    pieces = max_edits + 1

    def begin(size: Column, part: Column) -> Column:
        return F.floor(size * part / pieces).cast("int")

    def numbered(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))))
        return rows.withColumn("at", begin(F.col("size"), F.col("part"))).withColumn(
            "width", begin(F.col("size"), F.col("part") + 1) - F.col("at")
        )

    tokens = numbered(known.withColumn("size", F.length("token")))
    tokens = tokens.select("size", "part", F.col("token").substr(F.col("at") + 1, F.col("width")).alias("piece"), "token", "texts")
    length = F.length("word")
    sizes = F.sequence(F.greatest(length - max_edits, F.lit(1)), length + max_edits)
    tried = numbered(words.select("word", F.explode(sizes).alias("size")))
    tried = tried.withColumn("at", F.explode(F.sequence(F.col("at") - max_edits, F.col("at") + max_edits)))
    tried = tried.where((F.col("at") >= 0) & (F.col("at") + F.col("width") <= length))
    tried = tried.select("word", "size", "part", F.col("word").substr(F.col("at") + 1, F.col("width")).alias("piece")).distinct()
    close = tried.join(tokens, ["size", "part", "piece"]).withColumn("edits", F.levenshtein("word", "token", max_edits))
    best = F.min(F.struct("edits", (-F.col("texts")).alias("fewer"), "token"))
    return close.where("edits >= 0").groupBy("word").agg(best["token"].alias("correction"))
