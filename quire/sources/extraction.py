"""Extraction outcomes of PDF members.

A member's parse result (``pages``, ``pages_count``, ``parse_seconds``,
``parse_error``) becomes either stored text or a failure.  Failures never stop
a run: every outcome is a row with a nullable ``error``, and callers split on
it (see ``quarantine``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import DEFAULT_MAX_CHARS, DEFAULT_MAX_PAGES, extracted_text
from quire.sources.archives import eligible_pdf_rows

DEFAULT_TIMEOUT_SECONDS = 60.0
TIMEOUT_PREFIX = "TIMEOUT: "
NO_TEXT_ERROR = "PDF parser returned no pages"
EMPTY_ARCHIVE_ERROR = "BadZipFile: archive is empty (0 bytes)"


def extract_pdf_text(pdf_members: DataFrame, eligible: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
                     max_chars: int = DEFAULT_MAX_CHARS,
                     timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """One outcome per distinct PDF member of the openable archives.

    Columns: zip_path, member_name, text, file_size, pages_count, error.
    ``error`` is the parser's message, a 'TIMEOUT: ' message for parses over
    ``timeout_seconds``, or a message when no pages came back; ``text`` and
    ``pages_count`` are null exactly when ``error`` is set.
    """
    rows = eligible_pdf_rows(pdf_members, eligible)
    return extract_outcomes(rows, max_pages, max_chars, timeout_seconds)


def extract_outcomes(rows: DataFrame, max_pages: int = DEFAULT_MAX_PAGES, max_chars: int = DEFAULT_MAX_CHARS,
                     timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Outcomes of the given member listing rows, one per (zip_path, member_name, *keep)."""
    # Repeated listing rows of one member collapse to one; when repeats
    # disagree, a successful parse (null error sorts first) is preferred.
    # The text, of bounded length, is made before the exchange: raw pages are neither shuffled nor sorted here.
    text = F.when(F.col("parse_error").isNull(), extracted_text(F.col("pages"), max_pages, max_chars))
    parsed = F.struct("parse_error", "parse_seconds", "pages_count", F.col("pages").isNotNull().alias("read"), text.alias("text"))
    spread = rows.select("zip_path", "member_name", *keep, "file_size", parsed.alias("p")).repartition("zip_path", "member_name")
    picked = spread.groupBy("zip_path", "member_name", *keep).agg(F.max("file_size").alias("file_size"), F.min("p").alias("p"))
    error = (
        F.when(F.col("p.parse_error").isNotNull(), F.col("p.parse_error"))
        .when(
            F.col("p.parse_seconds") > F.lit(timeout_seconds),
            F.format_string(TIMEOUT_PREFIX + "extraction exceeded %.0f s", F.lit(timeout_seconds)),
        )
        .when(~F.col("p.read"), F.lit(NO_TEXT_ERROR))
    )
    return picked.select(
        "zip_path",
        "member_name",
        *keep,
        F.when(error.isNull(), F.col("p.text")).alias("text"),
        "file_size",
        F.when(error.isNull(), F.col("p.pages_count")).alias("pages_count"),
        error.alias("error"),
    )


def archive_outcomes(eligible: DataFrame) -> DataFrame:
    """One failed outcome per eligible archive that cannot be opened (length 0)."""
    return eligible.where(F.col("length") <= 0).select(
        F.col("path").alias("zip_path"),
        F.lit("").alias("member_name"),
        F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("bigint").alias("file_size"),
        F.lit(None).cast("int").alias("pages_count"),
        F.lit(EMPTY_ARCHIVE_ERROR).alias("error"),
    )


def all_outcomes(pdf_members: DataFrame, eligible: DataFrame, **kwargs) -> DataFrame:
    """Member outcomes plus archive-level outcomes."""
    return extract_pdf_text(pdf_members, eligible, **kwargs).unionByName(archive_outcomes(eligible))


def quarantine(outcomes: DataFrame) -> DataFrame:
    """Mark each outcome good (``ok``) or failed; every outcome lands on one side."""
    return outcomes.withColumn("ok", F.col("error").isNull())


def label_failures(outcomes: DataFrame) -> DataFrame:
    """Error records: absolute zip_path, raw file name ('' for archives), stage, message."""
    failed = outcomes.where(F.col("error").isNotNull())
    return failed.select(
        "zip_path",
        F.col("member_name").alias("pdf_filename"),
        F.when(F.col("member_name") == "", F.lit("archive")).otherwise(F.lit("extract")).alias("stage"),
        "error",
    )
