"""One query per operator, over the tables ``documents``, ``labels`` and ``benchmark`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import byte_bpe, decontaminate, licenses, near_dedup, pii, quality, secrets, token_counts, toxicity
from quire.session import materialize

#: Probability from which a text is called toxic.
TOXIC = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Documents that no lexicon is learned from, so that its scores can be tested on them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxic_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """A lexicon learned from a bounded number of labelled documents, chosen by a hash of their ids before any text is read."""
    known = labels.select("doc_id", "toxic").where(~held_out()).dropna().dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.SAMPLE_ROWS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return toxicity.learn_lexicon(materialize(sample, "labelled-texts"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the share of it found."""
    return decontaminate.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of each document."""
    return licenses.find_licenses(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a lexicon learned from the labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    lexicon = toxic_lexicon(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.score_toxicity("text", lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they are more than 2048."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document, and whether it is kept."""
    return quality.judge_quality(table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in each document, their number by kind, and the text without them."""
    found = pii.find_personal_data(table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != pii.TERM)
    counts = [_count(kind) for kind, *_ in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.listed(base), 256).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans"), "sanitized")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.token_digests(docs, tokenizer("byte_bpe_50k.tiktoken")).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in each document, and their number by kind."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM)
    counts = [_count(kind) for kind, *_ in secrets.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(pii.listed(base), 256).alias("base_sha256"), pii.listed(F.col("spans")).alias("spans"))
