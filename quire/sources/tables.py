"""Access to the stored tables of one deployment folder.

Every table is a Parquet file ``<data_dir>/<name>.parquet``.  Readers return
plain DataFrames; column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.session import ship_package

ARCHIVE_FILES = "archive_files"
PDF_MEMBERS = "pdf_members"
DOC_CATALOG = "doc_catalog"
DOC_TEXT = "doc_text"
ERROR_LOG_LINES = "error_log_lines"
SEARCH_REQUESTS = "search_requests"
DENY_LIST = "deny_list"
ZIP_FILES = "zip_files"

ALL_TABLES = (
    ARCHIVE_FILES,
    PDF_MEMBERS,
    DOC_CATALOG,
    DOC_TEXT,
    ERROR_LOG_LINES,
    SEARCH_REQUESTS,
    DENY_LIST,
    ZIP_FILES,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        ship_package(spark)
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
