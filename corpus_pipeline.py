"""From raw documents to token ids, in stages that are each written before the next one starts.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` has the columns of ``documents``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import byte_bpe, decontaminate, line_dedup, near_dedup, toxicity
from quire.llm.queries import TOXIC, table, tokenizer, toxic_lexicon
from quire.session import materialize

#: Percentage of shared shingles from which documents are near duplicates.
NEAR = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the lexicon does not call toxic."""
    lexicon = toxic_lexicon(docs, table(spark, data_dir, "labels"))
    return docs.where(toxicity.score_toxicity("text", lexicon) < TOXIC)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated runs of lines; one that has nothing else is dropped."""
    short = line_dedup.remove_repeated_runs(docs)
    emptied = (F.col("n_deleted") > 0) & (F.trim("text") == "")
    n_chars = F.when(F.col("n_deleted") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return short.where(~emptied | F.col("text").isNull()).withColumn("n_chars", n_chars.cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id."""
    kept = near_dedup.near_duplicates(docs, percent=NEAR).where("kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.find_contamination(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids, and with the text that these decode to."""
    encoded = byte_bpe.round_trip(docs, tokenizer("byte_bpe_50k.tiktoken"), decoded="text")
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over the folder's documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
