"""The lasting library: changes, searches, backfill and repair, each read back by opening the library anew."""

import uuid

import pytest
from pyspark.sql import functions as F

from quire import jobs
from quire.session import new_run_dir
from quire.sources.tables import Tables


@pytest.fixture
def path(spark):
    return new_run_dir(spark, "test-library")


def catalog(spark, ids):
    rows = spark.createDataFrame([(i,) for i in ids], "id bigint")
    return rows.select("id", F.lit("a.zip").alias("zip_path"), F.concat(F.lit("d"), "id").alias("pdf_filename"),
                       F.lit("{}").alias("metadata"), F.timestamp_seconds(F.lit(0)).alias("created_at"))


def texts(spark, **content):
    return spark.createDataFrame([(int(i[1:]), t) for i, t in content.items()], "id bigint, content string")


def test_new_ids_are_above_those_of_texts_without_a_document(spark, medium_dir):
    t = Tables(spark, medium_dir)
    known = {r["id"] for r in t.doc_catalog.select("id").collect()}
    top = max(known | {r["id"] for r in t.doc_text.select("id").collect()})
    assert top not in known
    for job in (jobs.ingest_archives, jobs.assign_document_ids, jobs.append_documents, jobs.upsert_documents, jobs.stream_ingest):
        new = {r["id"] for r in job(spark, medium_dir).select("id").collect()} - known
        assert new and min(new) == top + 1 and max(new) == top + len(new), job.__name__


def test_a_replaced_text_table_is_indexed_again(spark):
    folder = new_run_dir(spark, f"test-{uuid.uuid4().hex[:6]}")
    texts(spark, d1="red").write.parquet(f"{folder}/doc_text.parquet")
    assert jobs.match_term(spark, folder, "red").count() == 1
    texts(spark, d1="green").write.mode("overwrite").parquet(f"{folder}/doc_text.parquet")
    assert jobs.match_term(spark, folder, "red").count() == 0 and jobs.match_term(spark, folder, "green").count() == 1
