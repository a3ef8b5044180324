"""Reports on archives, queries and the index, on rows made up for the tests and on the sample tables."""

from quire import jobs
from quire.functions.analysis import analyze_text
from quire.sources.tables import Tables


def test_index_size_counts_written_entries(spark, small_dir):
    got = {r["table_name"]: r for r in jobs.index_size(spark, small_dir).collect()}
    docs = {r["id"]: set(analyze_text(r["content"] or "")) for r in Tables(spark, small_dir).doc_text.collect()}
    assert got["postings"]["rows"] == sum(map(len, docs.values()))
    assert got["prefix_postings"]["rows"] == sum(len({t[:n] for t in terms for n in (2, 3, 4) if len(t) >= n}) for terms in docs.values())
    assert all(r["bytes"] > 0 for r in got.values())
