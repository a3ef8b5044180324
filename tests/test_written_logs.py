"""Error logs and retry reports, read back as they were written."""

from pathlib import Path

from quire import jobs
from quire.sources.tables import Tables


def written(spark, folder):
    """The lines of a folder of text files, as a table of log lines."""
    parts = sorted(Path(folder.removeprefix("file:")).glob("part-*"))
    lines = [(str(p), line) for p in parts for line in p.read_text().split("\n")]
    return spark.createDataFrame([(i, p, line) for i, (p, line) in enumerate(lines)], "line_id bigint, log_file string, line string")


def triples(df):
    return sorted((r["zip_path"], r["pdf_filename"], r["error"]) for r in df.collect())


def test_retried_documents_are_reported_by_outcome(spark, medium_dir):
    outcomes = jobs.retry_failed(spark, medium_dir).collect()
    counts = {o: sum(r["outcome"] == o for r in outcomes) for o in ("inserted", "already_present", "failed", "archive_missing")}
    summary = jobs.retry_summary(spark, medium_dir).first()
    assert sum(counts.values()) == len(outcomes) == summary["records"]
    assert summary["failed"] == counts["failed"] + counts["archive_missing"]
    listed = {r["path"] for r in Tables(spark, medium_dir).archive_files.collect()}
    assert all((r["outcome"] == "archive_missing") == (r["zip_path"] not in listed) for r in outcomes)
    assert all((r["new_error"] is not None) == (r["outcome"] == "failed") for r in outcomes)
