"""Ingest, error logs and search over the sample tables and hand-made rows."""

import os
import uuid

from quire import jobs
from quire.plans.ingest import IngestSettings, ingest_archives
from quire.sources.tables import Tables

ROOT = "/srv/store/papers"


def test_search_answers_are_ranked_and_repeatable(spark, small_dir):
    hits = jobs.search_documents(spark, small_dir).collect()
    requests = {r["request_id"]: (r["user_query"] or "").strip() for r in Tables(spark, small_dir).search_requests.collect()}
    by_request = {}
    for h in hits:
        by_request.setdefault(h["request_id"], []).append(h)
    by_query = {}
    for rid, rows in by_request.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 20
        scores = [(r["bm25_score"], r["id"]) for r in rows]
        assert scores == sorted(scores)
        assert requests[rid] != ""
        answer = [(r["id"], r["bm25_score"]) for r in rows]
        assert by_query.setdefault(requests[rid], answer) == answer


def test_catalog_size_reads_file_lengths(spark, small_dir):
    rows = {r["table_name"]: r for r in jobs.catalog_size(spark, small_dir).collect()}
    size = os.path.getsize(os.path.join(small_dir, "doc_text.parquet"))
    assert rows["doc_text"]["bytes"] == size


def test_ingest_summary_agrees_with_ingest(spark, small_dir):
    summary = jobs.ingest_summary(spark, small_dir).first()
    stored = jobs.ingest_archives(spark, small_dir).count()
    failures = jobs.label_failures(spark, small_dir).collect()
    assert summary["pdfs_stored"] == stored
    assert summary["pdfs_failed"] == sum(1 for r in failures if r["stage"] == "extract")
    assert summary["archives_seen"] == jobs.count_archives(spark, small_dir).first()["archives"]


def test_streams_equal_batch(spark, small_dir):
    def docs(df):
        return sorted((r["zip_path"], r["pdf_filename"], r["content"], r["file_size"], r["pages_count"], r["metadata"])
                      for r in df.collect())

    assert docs(jobs.stream_ingest(spark, small_dir)) == docs(jobs.ingest_archives(spark, small_dir))

    def hits(df):
        return sorted((r["request_id"], r["rank"], r["id"], round(r["bm25_score"], 9)) for r in df.collect())

    assert hits(jobs.search_request_stream(spark, small_dir)) == hits(jobs.search_documents(spark, small_dir))


def test_highlight_tags_strip_back_to_content(spark, small_dir):
    texts = {r["id"]: r["content"] for r in Tables(spark, small_dir).doc_text.collect()}
    rows = jobs.highlight_matches(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert "<b>" in r["highlighted"]
        assert r["highlighted"].replace("<b>", "").replace("</b>", "") == texts[r["id"]]
