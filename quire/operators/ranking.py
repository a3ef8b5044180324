"""Ordering hits: top-k, full ranking, pages and relevance bands.

Scores are BM25 values where lower is better; ties are broken by the smaller
document id so every ordering is total and repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.ordering import with_global_position

DEFAULT_K = 20
PAGE_SIZE = 5
BANDS = ("very_high", "high", "medium", "low")


def relevance_band(score: Column | str) -> Column:
    """'very_high' below -10, 'high' below -8, 'medium' below -5, else 'low'."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s < -10, F.lit("very_high"))
        .when(s < -8, F.lit("high"))
        .when(s < -5, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def cataloged(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep only documents that have a catalog row."""
    return scores.join(catalog.select("id"), "id", "left_semi")


def top_k(scores: DataFrame, k: int = DEFAULT_K, by: str = "qkey") -> DataFrame:
    """The k lowest scores per ``by`` (ties by id), ranked from 1.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a query matching millions of documents ships at most k
    rows per map task instead of all its matches.
    """
    w = Window.partitionBy(by).orderBy(F.col("score").asc(), F.col("id").asc())
    return scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def rank_all(scores: DataFrame) -> DataFrame:
    """Rank every hit by (score, id) from 1; consecutive, no gaps, no single-task window."""
    return with_global_position(scores, [F.col("score").asc(), F.col("id").asc()], name="rank")


def page_of(rank: Column | str, page_size: int = PAGE_SIZE) -> Column:
    r = F.col(rank) if isinstance(rank, str) else rank
    return ((r - 1) / F.lit(page_size)).cast("int") + 1


def paginate(ranked: DataFrame, page: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """Rows of one page (ranks 5p-4 to 5p); a page outside 1..ceil(n/5) has no rows."""
    lo = (page - 1) * page_size + 1
    hi = page * page_size
    return ranked.where((F.col("rank") >= lo) & (F.col("rank") <= hi))


def band_counts(hits: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Total hits and hits per band (zeros included), globally or per ``by``."""
    band = relevance_band("score")
    aggs = [F.count(F.lit(1)).alias("total")] + [F.count_if(band == b).alias(b) for b in BANDS]
    if by:
        return hits.groupBy(*by).agg(*aggs)
    return hits.agg(*aggs)
