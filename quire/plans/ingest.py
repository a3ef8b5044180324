"""Ingest: turn an archive tree into stored, indexed documents and error records.

Plan: scan archives -> drop deny-listed ones -> PDF members of openable
archives -> natural key (relative path, decoded name) -> skip keys already
stored (anti join, so an interrupted run resumes exactly where it stopped)
-> extract -> split good outcomes from failures -> one document per key
(smallest raw name) -> ids above the stored maximum -> provenance metadata.
Failures go to the error records; nothing stops the run.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.metadata import build_provenance
from quire.functions.text import DEFAULT_MAX_CHARS, DEFAULT_MAX_PAGES
from quire.operators.catalog import assign_document_ids, dedupe_documents, not_stored, stored_ids
from quire.plans.library import Library
from quire.plans.store import DocumentStore
from quire.session import materialize
from quire.sources.archives import eligible_archives, eligible_pdf_rows, with_document_key
from quire.sources.extraction import (
    DEFAULT_TIMEOUT_SECONDS,
    archive_outcomes,
    extract_outcomes,
    label_failures,
)

NEW_DOCUMENT_COLUMNS = ["id", "zip_path", "pdf_filename", "content", "file_size", "pages_count", "metadata"]


@dataclass
class IngestSettings:
    root: str
    max_pages: int = DEFAULT_MAX_PAGES
    max_chars: int = DEFAULT_MAX_CHARS
    timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS
    retry: bool = False


def run_timestamp(epoch_seconds: int | None = None) -> Column:
    """The run's start as a timestamp in whole seconds (UTC instant)."""
    secs = int(time.time()) if epoch_seconds is None else int(epoch_seconds)
    return F.timestamp_seconds(F.lit(secs))


def keyed_pdf_rows(pdf_members: DataFrame, archive_files: DataFrame, deny_list: DataFrame, root: str) -> DataFrame:
    """Listing rows of eligible PDF members with their natural key."""
    eligible = eligible_archives(archive_files, deny_list)
    return with_document_key(eligible_pdf_rows(pdf_members, eligible), root)


def pending_members(pdf_members: DataFrame, archive_files: DataFrame, deny_list: DataFrame,
                    catalog: DataFrame, root: str) -> DataFrame:
    """Distinct eligible PDF members whose key is not stored yet (what a resumed run extracts)."""
    rows = keyed_pdf_rows(pdf_members, archive_files, deny_list, root)
    distinct = rows.select("zip_path", "member_name", "rel_path", "pdf_filename").distinct()
    return not_stored(distinct, catalog)


def member_outcomes(rows: DataFrame, settings: IngestSettings) -> DataFrame:
    """Extraction outcome per distinct member of keyed rows, carrying the key."""
    return extract_outcomes(
        rows, settings.max_pages, settings.max_chars, settings.timeout_seconds, keep=("rel_path", "pdf_filename")
    )


def fresh_documents(outcomes: DataFrame) -> DataFrame:
    """One document per key among successful outcomes, from the smallest raw member name."""
    good = outcomes.where(F.col("error").isNull()).select(
        "rel_path", "pdf_filename", "member_name", "zip_path", "text", "file_size", "pages_count"
    )
    return dedupe_documents(good, order_col="member_name")


def ingest_outcomes(pdf_members: DataFrame, archive_files: DataFrame, deny_list: DataFrame, catalog: DataFrame,
                    settings: IngestSettings) -> DataFrame:
    """Extraction outcomes of every pending member plus archive-level failures.

    Columns: zip_path, member_name, rel_path, pdf_filename, text, file_size,
    pages_count, error.  Members whose key is stored are never extracted.
    """
    eligible = eligible_archives(archive_files, deny_list)
    rows = with_document_key(eligible_pdf_rows(pdf_members, eligible), settings.root)
    outcomes = member_outcomes(not_stored(rows, catalog), settings)
    archives = archive_outcomes(eligible).withColumn("rel_path", F.lit(None).cast("string")).withColumn(
        "pdf_filename", F.lit(None).cast("string")
    )
    return outcomes.unionByName(archives)


def documents_and_failures(outcomes: DataFrame, taken: DataFrame, settings: IngestSettings,
                           created_at: Column | None = None, kept: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(new documents, error records) from outcomes; new ids are above those ``taken``, and keys of the catalog ``kept`` are not new.

    New documents: id, zip_path (relative), pdf_filename, content, file_size,
    pages_count, metadata, created_at.  Error records: zip_path (absolute),
    pdf_filename (raw, '' for archives), stage, error.
    """
    docs = fresh_documents(outcomes.where(F.col("rel_path").isNotNull()))
    docs = docs if kept is None else not_stored(docs, kept)
    with_ids = assign_document_ids(docs, taken, created_at if created_at is not None else run_timestamp())
    new_docs = with_ids.select(
        "id",
        F.col("rel_path").alias("zip_path"),
        "pdf_filename",
        F.col("text").alias("content"),
        "file_size",
        "pages_count",
        build_provenance(settings.root, F.col("file_size"), F.col("pages_count"), settings.retry).alias("metadata"),
        "created_at",
    )
    failures = label_failures(outcomes.drop("rel_path", "pdf_filename"))
    return new_docs, failures


def plan_ingest(pdf_members: DataFrame, archive_files: DataFrame, deny_list: DataFrame, catalog: DataFrame,
                contents: DataFrame, settings: IngestSettings, created_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Lazy (new documents, error records) of one ingest run."""
    outcomes = ingest_outcomes(pdf_members, archive_files, deny_list, catalog, settings)
    return documents_and_failures(outcomes, stored_ids(catalog, contents), settings, created_at)


def ingest_archives(store: DocumentStore, pdf_members: DataFrame, archive_files: DataFrame, deny_list: DataFrame,
                    settings: IngestSettings, batch_id: int | None = None) -> DataFrame:
    """Run one ingest into ``store`` and return the newly stored documents.

    Outcomes are written once (extraction runs once per member), then the
    batch with its ids is written and read back, so ids are fixed once and
    nothing downstream recomputes them.
    """
    batch = store.next_batch_id() if batch_id is None else batch_id
    catalog = store.catalog()
    staging = f"{store.path}/staging/batch_id={batch}"
    ingest_outcomes(pdf_members, archive_files, deny_list, catalog, settings).write.mode("overwrite").parquet(
        f"{staging}/outcomes"
    )
    outcomes = store.spark.read.parquet(f"{staging}/outcomes")
    new_docs, failures = documents_and_failures(outcomes, stored_ids(catalog, store.contents()), settings)
    new_docs.write.mode("overwrite").parquet(f"{staging}/documents")
    written = store.spark.read.parquet(f"{staging}/documents")
    store.append_batch(batch, written)
    store.append_errors(batch, failures)
    return written.select(*NEW_DOCUMENT_COLUMNS)


def store_outcomes(library: Library, outcomes: DataFrame, settings: IngestSettings) -> DataFrame:
    """Add the documents and failures among written ``outcomes`` to the library in one step; return the new documents.

    Keys that the library holds are left alone, so that storing the same outcomes again adds no document.
    """
    catalog = library.table("catalog")
    keyed = with_document_key(outcomes, settings.root)
    keyed = keyed.withColumn("rel_path", F.when(F.col("member_name") != "", F.col("rel_path")))
    docs, failures = documents_and_failures(keyed, stored_ids(catalog, library.table("contents")), settings, kept=catalog)
    docs = materialize(docs, "new-documents")
    library.append(catalog=docs, contents=docs, errors=failures)
    return docs
