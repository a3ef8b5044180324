"""Archive and catalog queries compared with independent SQL run on DuckDB."""

import os

import duckdb
import pytest

from quire import jobs
from quire.operators import catalog
from quire.sources import archives

CASES = {
    "scan_archives": (jobs.scan_archives, archives.SCAN_ARCHIVES_SQL),
    "count_archives": (jobs.count_archives, archives.COUNT_ARCHIVES_SQL),
    "skip_archives": (jobs.skip_archives, archives.SKIP_ARCHIVES_SQL),
    "filter_pdf_members": (jobs.filter_pdf_members, archives.FILTER_PDF_MEMBERS_SQL),
    "list_archive_members": (jobs.list_archive_members, archives.LIST_ARCHIVE_MEMBERS_SQL),
    "read_archive_members": (jobs.read_archive_members, archives.READ_ARCHIVE_MEMBERS_SQL),
    "count_pdfs_per_archive": (jobs.count_pdfs_per_archive, archives.COUNT_PDFS_PER_ARCHIVE_SQL),
    "catalog_stats": (jobs.catalog_stats, catalog.CATALOG_STATS_SQL),
    "last_entry": (jobs.last_entry, catalog.LAST_ENTRY_SQL),
    "archive_basename": (jobs.archive_basename, catalog.ARCHIVE_BASENAME_SQL),
}
TABLES = ["archive_files", "pdf_members", "doc_catalog", "doc_text", "deny_list"]


def sql_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return sorted(tuple(r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_matches_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    job, sql = CASES[name]
    got = sorted(tuple(r) for r in job(spark, folder).collect())
    assert got == sql_rows(folder, sql)


def test_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    for name in ["scan_archives", "skip_archives", "filter_pdf_members", "read_archive_members", "catalog_stats"]:
        job, sql = CASES[name]
        got = sorted(tuple(r) for r in job(spark, folder).collect())
        assert got == sql_rows(folder, sql), name
