"""Retry: re-process logged failures and store what now extracts.

Each logged record gets one outcome, the first that applies:
'archive_missing' (its archive is not in the listing), 'already_present'
(its key is stored), 'inserted' (its member now extracts) or 'failed'.
Repeated records share their key's outcome; every key is extracted and
stored at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import decode_filename, relative_path
from quire.operators.catalog import catalog_keys, stored_ids
from quire.operators.ordering import with_global_position
from quire.plans.ingest import IngestSettings, documents_and_failures, member_outcomes, run_timestamp
from quire.session import materialize
from quire.sources.errorlog import filter_retryable_errors, read_error_log

OUTCOMES = ("inserted", "already_present", "archive_missing", "failed")
SUCCESS = ("inserted", "already_present")


def retry_records(lines: DataFrame, root: str) -> DataFrame:
    """Retryable log records with their natural key."""
    records = filter_retryable_errors(read_error_log(lines))
    return records.withColumn("rel_path", relative_path(F.col("zip_path"), root)).withColumn(
        "key_name", decode_filename(F.col("pdf_filename"))
    )


def plan_retry(lines: DataFrame, archive_files: DataFrame, pdf_members: DataFrame, catalog: DataFrame,
               contents: DataFrame, settings: IngestSettings, created_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(outcome per record, documents to insert).

    Outcomes: log_file, first_line_id, zip_path, pdf_filename, error, outcome,
    new_error.  Documents carry metadata with ``retry: true``.
    """
    records = retry_records(lines, settings.root)
    archives = archive_files.select(F.col("path").alias("zip_path")).distinct().withColumn("_exists", F.lit(True))
    stored = catalog_keys(catalog).select(
        "rel_path", F.col("pdf_filename").alias("key_name"), F.lit(True).alias("_stored")
    )
    flagged = records.join(archives, "zip_path", "left").join(stored, ["rel_path", "key_name"], "left")
    # Distinct (archive, raw name) pairs to extract: only records not settled already.
    todo = (
        flagged.where(F.col("_exists").isNotNull() & F.col("_stored").isNull())
        .select("zip_path", F.col("pdf_filename").alias("member_name"), "rel_path", F.col("key_name").alias("pdf_filename"))
        .distinct()
    )
    rows = pdf_members.join(todo, ["zip_path", "member_name"])
    # Written once: both the documents to insert and the per-record verdicts read the outcomes.
    outcomes = materialize(member_outcomes(rows, settings), "retry-outcomes")
    retry_settings = IngestSettings(settings.root, settings.max_pages, settings.max_chars, settings.timeout_seconds, retry=True)
    docs, _ = documents_and_failures(outcomes, stored_ids(catalog, contents), retry_settings, created_at if created_at is not None else run_timestamp())
    inserted_keys = docs.select(F.col("zip_path").alias("rel_path"), F.col("pdf_filename").alias("key_name"), F.lit(True).alias("_ins"))
    member_state = outcomes.select(
        "zip_path", F.col("member_name").alias("pdf_filename"), F.col("error").alias("_member_error"), F.lit(True).alias("_listed")
    )
    judged = flagged.join(inserted_keys, ["rel_path", "key_name"], "left").join(
        member_state, ["zip_path", "pdf_filename"], "left"
    )
    outcome = (
        F.when(F.col("_exists").isNull(), F.lit("archive_missing"))
        .when(F.col("_stored").isNotNull(), F.lit("already_present"))
        .when(F.col("_ins").isNotNull() & F.col("_listed").isNotNull() & F.col("_member_error").isNull(), F.lit("inserted"))
        .otherwise(F.lit("failed"))
    )
    result = judged.withColumn("outcome", outcome).withColumn(
        "new_error",
        F.when(F.col("outcome") == "failed", F.coalesce(F.col("_member_error"), F.lit(""))),
    )
    return (
        result.select("log_file", "first_line_id", "zip_path", "pdf_filename", "error", "outcome", "new_error"),
        docs,
    )


def retry_summary(outcomes: DataFrame) -> DataFrame:
    """Records, successes, failures and the success rate (percent, one decimal, half up)."""
    ok = F.col("outcome").isin(*SUCCESS)
    agg = outcomes.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(~ok).alias("failed"),
    )
    rate = F.when(
        F.col("records") > 0,
        F.round(F.col("succeeded").cast("decimal(38,6)") * 100 / F.col("records").cast("decimal(38,6)"), 1),
    )
    return agg.select("records", "succeeded", "failed", rate.cast("double").alias("success_rate"))


def running_progress(outcomes: DataFrame, every: int = 10) -> DataFrame:
    """Cumulative processed / succeeded / failed at every ``every``-th record and at the last one."""
    ok = F.col("outcome").isin(*SUCCESS)
    positioned = with_global_position(
        outcomes,
        [F.col("log_file").asc(), F.col("first_line_id").asc()],
        name="processed",
        running={"succeeded": ok.cast("int"), "failed": (~ok).cast("int")},
    )
    total = outcomes.agg(F.count(F.lit(1))).scalar()
    return positioned.where(((F.col("processed") % every) == 0) | (F.col("processed") == total)).select(
        "processed", "succeeded", "failed"
    )


def infer_root_directory(records: DataFrame, marker: str | None = None) -> DataFrame:
    """Common directory of the records' archives, climbing to the deepest ``marker`` directory.

    The common prefix of all component lists equals the common prefix of
    their lexicographic minimum and maximum, so two aggregates suffice.
    """
    dirs = records.select(F.slice(F.split("zip_path", "/"), 1, F.size(F.split("zip_path", "/")) - 1).alias("d"))
    agg = dirs.agg(F.min("d").alias("lo"), F.max("d").alias("hi"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
    n = F.least(F.size("lo"), F.size("hi"))
    mismatch = F.array_position(
        F.transform(F.sequence(F.lit(1), n), lambda i: F.element_at("lo", i) != F.element_at("hi", i)), True
    )
    shared = F.when(n <= 0, F.lit(0)).when(mismatch == 0, n).otherwise(mismatch - 1)
    common_parts = F.slice("lo", 1, shared)

    def as_path(parts: Column) -> Column:
        joined = F.array_join(parts, "/")
        return F.when((joined == "") | joined.isNull(), F.lit("/")).otherwise(joined)

    out = agg.select(common_parts.alias("_parts"))
    if marker is None:
        return out.select(as_path(F.col("_parts")).alias("common"), as_path(F.col("_parts")).alias("root"))
    deepest = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size("_parts"), F.lit(1))),
        F.lit(0),
        lambda acc, i: F.when(F.element_at("_parts", i) == F.lit(marker), i).otherwise(acc),
    )
    root = F.when(deepest > 0, as_path(F.slice("_parts", 1, deepest))).otherwise(as_path(F.col("_parts")))
    return out.select(as_path(F.col("_parts")).alias("common"), root.alias("root"))
