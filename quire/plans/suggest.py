"""Corrected queries for searches that find nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.analysis import folded_tokens, stem
from quire.operators.batches import best_matches, prepare_batch
from quire.operators.matching import SearchIndex, parse_queries
from quire.operators.spelling import closest_words, word_counts
from quire.plans.query_syntax import wanted_words_column
from quire.session import materialize


def suggest_queries(queries: DataFrame, catalog: DataFrame, doc_text: DataFrame, index: SearchIndex) -> DataFrame:
    """A correction of each query (``qkey``) without hits whose unknown words resemble known ones: query, suggestion, matches.

    A word is unknown if no text holds its stem.  It is replaced in place by the closest word of the texts (see
    ``closest_words``), and everything else stays.  Prefixes and what stands to the right of a NOT are left alone.  ``matches``
    counts the documents that the suggestion finds, which may be none.  Blank and malformed queries have no rows.
    """
    asked = parse_queries(queries).where("plan.ok").select("qkey")
    answered = best_matches(prepare_batch(asked, index), catalog, 1).select("qkey")
    failed = materialize(asked.join(answered, "qkey", "left_anti"), "failed-queries")
    words = failed.select("qkey", F.inline(wanted_words_column("qkey")))
    words = words.withColumn("word", F.get(folded_tokens(F.col("qkey").substr(F.col("start") + 1, F.col("length"))), F.lit(0)))
    terms = words.select("word").distinct().withColumn("term", stem("word"))
    unknown = materialize(terms.join(index.vocabulary(), "term", "left_anti").select("word"), "unknown-words")
    fixes = words.join(closest_words(unknown, word_counts(doc_text)), "word").groupBy("qkey").agg(
        F.sort_array(F.collect_list(F.struct("start", "length", "correction")), asc=False).alias("fixes")
    )
    # From the last word to the first, so that the places of the others stay right.
    suggestion = F.aggregate("fixes", F.col("qkey"), lambda q, f: F.overlay(q, f["correction"], f["start"] + 1, f["length"]))
    suggested = materialize(fixes.select("qkey", suggestion.alias("suggestion")), "suggestions")
    batch = prepare_batch(suggested.select(F.col("suggestion").alias("qkey")), index)
    counts = best_matches(batch, catalog, 1).select(F.col("qkey").alias("suggestion"), "matches")
    return suggested.join(counts, "suggestion", "left").select(
        F.col("qkey").alias("query"), "suggestion", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")
    )
