"""The archive tree and the members of each archive.

``archive_files`` is a listing of the tree (path, modification_time, length),
as a ``binaryFile`` scan or a file-system inventory would give it.
``pdf_members`` holds one row per archive member as listed and parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import archive_basename, decode_filename, relative_path
from quire.session import broadcast_if_small

DENY_LIST_MAX_ROWS = 100_000


def is_archive_name(path: Column | str) -> Column:
    """A file whose name ends '.zip' in any letter case."""
    p = F.col(path) if isinstance(path, str) else path
    return F.lower(p).endswith(".zip")


def is_pdf_name(name: Column | str) -> Column:
    """A member whose raw name ends '.pdf' in any letter case."""
    n = F.col(name) if isinstance(name, str) else name
    return F.lower(n).endswith(".pdf")


def scan_archives(archive_files: DataFrame) -> DataFrame:
    """Every archive in the tree, hidden, underscore and empty files included."""
    return archive_files.where(is_archive_name("path")).select("path", "length")


def skip_archives(archives: DataFrame, deny_list: DataFrame) -> DataFrame:
    """Archives whose base name is not exactly on the deny list."""
    names = deny_list.select(F.col("archive_name").alias("_deny_name")).where(F.col("_deny_name").isNotNull()).distinct()
    names = broadcast_if_small(names, DENY_LIST_MAX_ROWS)
    return archives.join(names, archive_basename(F.col("path")) == F.col("_deny_name"), "left_anti")


def eligible_archives(archive_files: DataFrame, deny_list: DataFrame) -> DataFrame:
    """Archives ingest considers: scanned and not deny-listed (empty ones included)."""
    return skip_archives(scan_archives(archive_files), deny_list)


def openable_archives(eligible: DataFrame) -> DataFrame:
    """Eligible archives that have bytes to open (length above 0)."""
    return eligible.where(F.col("length") > 0).select(F.col("path").alias("zip_path"))


def list_archive_members(pdf_members: DataFrame, eligible: DataFrame) -> DataFrame:
    """Distinct members of openable archives with how many listing rows each has."""
    members = pdf_members.join(openable_archives(eligible), "zip_path", "left_semi")
    return members.groupBy("zip_path", "member_name").agg(F.count(F.lit(1)).alias("entries"))


def filter_pdf_members(members: DataFrame) -> DataFrame:
    """Members whose raw name ends '.pdf' in any case."""
    return members.where(is_pdf_name("member_name"))


def eligible_pdf_rows(pdf_members: DataFrame, eligible: DataFrame) -> DataFrame:
    """All listing rows of PDF members of openable archives (repeats kept)."""
    members = pdf_members.where(is_pdf_name("member_name"))
    return members.join(openable_archives(eligible), "zip_path", "left_semi")


def read_archive_members(pdf_members: DataFrame, eligible: DataFrame) -> DataFrame:
    """One row per distinct PDF member with its uncompressed size (largest on disagreement)."""
    rows = eligible_pdf_rows(pdf_members, eligible)
    return rows.groupBy("zip_path", "member_name").agg(F.max("file_size").alias("file_size"))


def with_document_key(df: DataFrame, root: str, path_col: str = "zip_path",
                      name_col: str = "member_name") -> DataFrame:
    """Add the natural key: ``rel_path`` (relative to ``root``) and decoded ``pdf_filename``."""
    return df.withColumn("rel_path", relative_path(F.col(path_col), root)).withColumn(
        "pdf_filename", decode_filename(F.col(name_col))
    )


def count_pdfs_per_archive(pdf_members: DataFrame, eligible: DataFrame) -> DataFrame:
    """Distinct PDF member names per eligible archive; 0 for empty or PDF-less ones."""
    pdfs = (
        pdf_members.where(is_pdf_name("member_name"))
        .groupBy("zip_path")
        .agg(F.count_distinct("member_name").alias("pdfs"))
    )
    return (
        eligible.select("path", "length")
        .join(pdfs, F.col("path") == F.col("zip_path"), "left")
        .select("path", F.when(F.col("length") > 0, F.coalesce("pdfs", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("pdfs"))
    )


# Independent SQL statements of what the archive queries return, over tables
# registered under their own names (archive_files, pdf_members, deny_list).
# Tests run them on another engine and compare with the DataFrame jobs.

SCAN_ARCHIVES_SQL = """
SELECT path, length
FROM archive_files
WHERE lower(path) LIKE '%.zip'
"""

COUNT_ARCHIVES_SQL = """
SELECT count(*) AS archives
FROM archive_files
WHERE lower(path) LIKE '%.zip'
"""

SKIP_ARCHIVES_SQL = """
SELECT path
FROM archive_files
WHERE lower(path) LIKE '%.zip'
  AND regexp_extract(path, '[^/]*$') NOT IN (SELECT archive_name FROM deny_list)
"""

FILTER_PDF_MEMBERS_SQL = """
SELECT DISTINCT zip_path, member_name
FROM pdf_members
WHERE lower(member_name) LIKE '%.pdf'
"""

LIST_ARCHIVE_MEMBERS_SQL = """
WITH eligible AS (
  SELECT path FROM archive_files
  WHERE lower(path) LIKE '%.zip' AND length > 0
    AND regexp_extract(path, '[^/]*$') NOT IN (SELECT archive_name FROM deny_list)
)
SELECT m.zip_path, m.member_name, count(*) AS entries
FROM pdf_members m JOIN eligible e ON m.zip_path = e.path
GROUP BY m.zip_path, m.member_name
"""

READ_ARCHIVE_MEMBERS_SQL = """
WITH eligible AS (
  SELECT path FROM archive_files
  WHERE lower(path) LIKE '%.zip' AND length > 0
    AND regexp_extract(path, '[^/]*$') NOT IN (SELECT archive_name FROM deny_list)
)
SELECT m.zip_path, m.member_name, max(m.file_size) AS file_size
FROM pdf_members m JOIN eligible e ON m.zip_path = e.path
WHERE lower(m.member_name) LIKE '%.pdf'
GROUP BY m.zip_path, m.member_name
"""

COUNT_PDFS_PER_ARCHIVE_SQL = """
WITH kept AS (
  SELECT path, length FROM archive_files
  WHERE lower(path) LIKE '%.zip'
    AND regexp_extract(path, '[^/]*$') NOT IN (SELECT archive_name FROM deny_list)
)
SELECT k.path,
       CASE WHEN k.length > 0
            THEN count(DISTINCT m.member_name) FILTER (WHERE lower(m.member_name) LIKE '%.pdf')
            ELSE 0 END AS pdfs
FROM kept k LEFT JOIN pdf_members m ON m.zip_path = k.path
GROUP BY k.path, k.length
"""
