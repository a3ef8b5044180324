"""Ready-to-run jobs over one folder of stored tables.

Each function takes ``(spark, data_dir)`` (plus optional parameters), reads
the tables it needs from ``data_dir`` and returns a DataFrame.  Jobs that
write (ingest, retry, upsert, logs, snapshots) write under a fresh folder in
the session's shared checkpoint directory and never touch ``data_dir``.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import metadata as meta
from quire.functions import text as txt
from quire.operators import catalog as cat
from quire.operators import index as idx
from quire.operators import ranking as rk
from quire.operators.highlight import with_text_views
from quire.operators.matching import SearchIndex, evaluate, match_leaves, prepare_queries, query_frame
from quire.operators.vectors import learn_vectors
from quire.plans import coverage as cov
from quire.plans import ingest as ing
from quire.plans import maintenance as mnt
from quire.plans import retry as rty
from quire.plans import search as srch
from quire.plans.backfill import backfill_months
from quire.plans.library import Library
from quire.plans.page_search import search_pages, store_pages
from quire.plans.query_syntax import parse_query
from quire.plans.repair import repair_library
from quire.plans.store import DocumentStore
from quire.plans.suggest import suggest_queries as _suggest_queries
from quire.session import materialize, new_run_dir
from quire.sources import archives as arc
from quire.sources import errorlog as elog
from quire.sources import extraction as ext
from quire.sources.tables import Tables, table_path
from quire.sources.zip_files import zip_outcomes
from quire.streaming.ingest_stream import stream_ingest as _stream_ingest
from quire.streaming.search_stream import serve_requests

# Root of the archive tree the stored paths are relative to.
DEFAULT_ARCHIVE_ROOT = "/srv/store/papers"
DEFAULT_QUERY = "the OR mat*"
# Folder of the archives that wait to be ingested as files.
DEFAULT_INBOX = "/srv/store/inbox"


def _settings(root: str = DEFAULT_ARCHIVE_ROOT, retry: bool = False) -> ing.IngestSettings:
    return ing.IngestSettings(root=root, retry=retry)


def _eligible(t: Tables) -> DataFrame:
    return arc.eligible_archives(t.archive_files, t.deny_list)


def _index(t: Tables) -> SearchIndex:
    return SearchIndex.for_table(t.spark, table_path(t.data_dir, "doc_text"))


def _quote(term: str) -> str:
    return '"' + term.replace('"', '""') + '"'


def _checked(spark: SparkSession, query: str) -> DataFrame:
    plan = parse_query(query)
    if not plan["ok"]:
        raise ValueError(f"malformed query {query!r}: {plan['error']}")
    return query_frame(spark, query)


def _scores(spark, t: Tables, query: str) -> DataFrame:
    return evaluate(_checked(spark, query), _index(t))


def _ids(spark, t: Tables, query: str) -> DataFrame:
    return _scores(spark, t, query).select("id")


def _leaf(spark, t: Tables, query: str) -> DataFrame:
    return match_leaves(_checked(spark, query), _index(t))


def _top(spark, t: Tables, query: str, k: int = rk.DEFAULT_K) -> DataFrame:
    return rk.top_k(rk.cataloged(_scores(spark, t, query), t.doc_catalog), k)


def _top_with_views(spark, t: Tables, query: str, views, k: int = rk.DEFAULT_K) -> DataFrame:
    """Top-k hits of ``query`` with the text ``views`` asked for (highlighted, snippet)."""
    index = _index(t)
    prepared = prepare_queries(_checked(spark, query), index)
    top = materialize(rk.top_k(rk.cataloged(evaluate(prepared, index), t.doc_catalog), k), "top-hits")
    return with_text_views(top, t.doc_text, index, prepared=prepared, views=views)


# --- analysis and index -------------------------------------------------

def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return idx.tokenize_documents(Tables(spark, data_dir).doc_text).select("id", "pos", "token")


def fold_diacritics(spark: SparkSession, data_dir: str) -> DataFrame:
    return idx.fold_vocabulary(Tables(spark, data_dir).doc_text)


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return idx.stem_vocabulary(Tables(spark, data_dir).doc_text)


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index and save it clustered by term; return the saved table."""
    out = new_run_dir(spark, "postings")
    idx.write_postings(idx.postings_from_text(Tables(spark, data_dir).doc_text), out)
    return spark.read.parquet(out)


def build_prefix_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return idx.build_prefix_postings(idx.postings_from_text(Tables(spark, data_dir).doc_text))


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return idx.term_statistics(idx.postings_from_text(t.doc_text), idx.corpus_stats(t.doc_text))


def bm25_score(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    return _scores(spark, Tables(spark, data_dir), query).select("id", "score")


def relevance_band(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    return bm25_score(spark, data_dir, query).withColumn("band", rk.relevance_band("score"))


def select_snippet(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    top = _top_with_views(spark, Tables(spark, data_dir), query, ("snippet",))
    return top.select(F.col("rank").cast("int").alias("rank"), "id", "snippet")


def highlight_matches(spark: SparkSession, data_dir: str, query: str = "the") -> DataFrame:
    return _top_with_views(spark, Tables(spark, data_dir), query, ("highlighted",)).select("id", "highlighted")


# --- matching -----------------------------------------------------------

def match_term(spark: SparkSession, data_dir: str, term: str = "the") -> DataFrame:
    return _leaf(spark, Tables(spark, data_dir), _quote(term)).select("id", "tf", "dl")


def match_all(spark: SparkSession, data_dir: str, terms=("the", "with")) -> DataFrame:
    return _ids(spark, Tables(spark, data_dir), " AND ".join(_quote(x) for x in terms))


def match_any(spark: SparkSession, data_dir: str, terms=("mat", "lin")) -> DataFrame:
    return _ids(spark, Tables(spark, data_dir), " OR ".join(_quote(x) for x in terms))


def match_exclude(spark: SparkSession, data_dir: str, left: str = "the", right: str = "and") -> DataFrame:
    return _ids(spark, Tables(spark, data_dir), f"({left}) NOT ({right})")


def match_boolean(spark: SparkSession, data_dir: str, query: str = "(mat OR lin) AND the NOT with") -> DataFrame:
    return _ids(spark, Tables(spark, data_dir), query)


def match_phrase(spark: SparkSession, data_dir: str, phrase: str = "of the") -> DataFrame:
    return _leaf(spark, Tables(spark, data_dir), _quote(phrase)).select("id", "tf")


def match_prefix(spark: SparkSession, data_dir: str, prefix: str = "mat") -> DataFrame:
    return _leaf(spark, Tables(spark, data_dir), _quote(prefix) + "*").select("id", "tf")


def match_phrase_prefix(spark: SparkSession, data_dir: str, phrase: str = "the mat") -> DataFrame:
    return _leaf(spark, Tables(spark, data_dir), _quote(phrase) + " *").select("id", "tf")


def match_near(spark: SparkSession, data_dir: str, terms=("the", "of"), distance: int = 2) -> DataFrame:
    inner = " ".join(_quote(x) for x in terms)
    return _ids(spark, Tables(spark, data_dir), f"NEAR({inner}, {int(distance)})")


def match_initial(spark: SparkSession, data_dir: str, term: str = "the") -> DataFrame:
    return _ids(spark, Tables(spark, data_dir), "^" + _quote(term))


# --- ranking and results ---------------------------------------------------

def top_k_hits(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, k: int = 20) -> DataFrame:
    top = _top(spark, Tables(spark, data_dir), query, k)
    return top.select(F.col("rank").cast("int").alias("rank"), "id", "score")


def rank_hits(spark: SparkSession, data_dir: str, query: str = "mat*") -> DataFrame:
    t = Tables(spark, data_dir)
    hits = rk.cataloged(_scores(spark, t, query), t.doc_catalog).select("id", "score")
    return rk.rank_all(hits).select("rank", "id", "score")


def paginate_hits(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, page: int = 2) -> DataFrame:
    """One page of the returned hits.  A page outside the range has no rows, and a warning names the pages there are."""
    hits = materialize(_top(spark, Tables(spark, data_dir), query), "top-hits")
    pages = -(-hits.count() // rk.PAGE_SIZE)
    if not 1 <= page <= pages:
        warnings.warn(f"page {page} is rejected: {query!r} has {pages} pages", stacklevel=2)
    return rk.paginate(hits, page).select(F.col("rank").cast("int").alias("rank"), "id", "score")


def hit_detail(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, n: int = 3) -> DataFrame:
    t = Tables(spark, data_dir)
    top = _top(spark, t, query).where(F.col("rank") == n)
    return top.join(t.doc_catalog.select("id", "zip_path", "pdf_filename"), "id").select(
        F.col("rank").cast("int").alias("rank"), "id", "zip_path", "pdf_filename"
    )


def relevance_histogram(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    return rk.band_counts(_top(spark, Tables(spark, data_dir), query))


def join_hits_metadata(spark: SparkSession, data_dir: str, term: str = "the") -> DataFrame:
    t = Tables(spark, data_dir)
    ids = _leaf(spark, t, _quote(term)).select("id").distinct()
    return ids.join(t.doc_catalog.select("id", "zip_path", "pdf_filename", "metadata"), "id")


def project_hits(spark: SparkSession, data_dir: str, query: str = "the") -> DataFrame:
    t = Tables(spark, data_dir)
    shown = _top_with_views(spark, t, query, ("snippet",)).join(
        t.doc_catalog.select("id", "zip_path", "pdf_filename", "metadata"), "id"
    )
    m = meta.extract_metadata("metadata")
    size = F.nullif(m["file_size"], F.lit(0))
    return shown.select(
        F.col("rank").cast("int").alias("rank"),
        F.col("pdf_filename").alias("file_name"),
        txt.archive_basename("zip_path").alias("archive"),
        F.when(size.isNotNull(), F.format_number(size, 0)).alias("size"),
        F.nullif(m["pages_count"], F.lit(0)).alias("pages"),
        F.format_string("%.4f", F.col("score")).alias("score"),
        "snippet",
    )


# --- search requests -----------------------------------------------------

def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return srch.search_documents(t.search_requests, t.doc_catalog, t.doc_text, _index(t))


def semantic_search(spark: SparkSession, data_dir: str, vectors_path: str | None = None) -> DataFrame:
    """Answer every search request with the documents closest in meaning, also where words differ.

    The vectors are learned from the stored texts and saved, unless ``vectors_path`` names those of an earlier run.
    """
    t = Tables(spark, data_dir)
    index = _index(t)
    if not vectors_path:
        vectors_path = new_run_dir(spark, "vectors")
        learn_vectors(index.postings, F.lit(index.stats.first()["n_docs"]), vectors_path)
    return srch.semantic_search(t.search_requests, t.doc_catalog, index, vectors_path)


def search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell for each past query which documents stored since it was last asked match it."""
    t = Tables(spark, data_dir)
    return srch.search_alerts(t.search_requests, t.doc_catalog, _index(t))


def suggest_queries(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Offer a corrected query for each search request that finds nothing because of mistyped words.

    ``requests`` (user_query) takes the place of the stored ones.
    """
    t = Tables(spark, data_dir)
    asked = (requests or t.search_requests).select(txt.trim_whitespace("user_query").alias("qkey"))
    return _suggest_queries(asked, t.doc_catalog, t.doc_text, _index(t))


def search_request_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rows, _ = srch.request_pages(t.search_requests, t.doc_catalog, t.doc_text, _index(t))
    return rows


def request_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return srch.request_band_counts(t.search_requests, t.doc_catalog, t.doc_text, _index(t))


def search_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    run = new_run_dir(spark, "search-stream")
    return serve_requests(
        spark, data_dir, t.doc_catalog, t.doc_text, f"{run}/out", f"{run}/checkpoint", index=_index(t),
        file_pattern="search_requests.parquet",
    )


# --- archives and members ------------------------------------------------

def scan_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return arc.scan_archives(Tables(spark, data_dir).archive_files)


def skip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return _eligible(Tables(spark, data_dir)).select("path")


def count_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return arc.scan_archives(Tables(spark, data_dir).archive_files).agg(F.count(F.lit(1)).alias("archives"))


def relative_path(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    files = Tables(spark, data_dir).archive_files
    return files.select("path", txt.relative_path("path", root).alias("relative"))


def list_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return arc.list_archive_members(t.pdf_members, _eligible(t))


def filter_pdf_members(spark: SparkSession, data_dir: str) -> DataFrame:
    members = Tables(spark, data_dir).pdf_members.select("zip_path", "member_name")
    return arc.filter_pdf_members(members).distinct()


def read_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return arc.read_archive_members(t.pdf_members, _eligible(t))


def count_pdfs_per_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return arc.count_pdfs_per_archive(t.pdf_members, _eligible(t))


def decode_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    names = Tables(spark, data_dir).pdf_members.select("member_name").distinct()
    return names.select("member_name", txt.decode_filename("member_name").alias("decoded"))


def _parsed_members(t: Tables) -> DataFrame:
    members = t.pdf_members.where(F.col("pages").isNotNull())
    return members.groupBy("zip_path", "member_name").agg(F.min("pages").alias("pages"))


def concat_pages(spark: SparkSession, data_dir: str, max_pages: int = txt.DEFAULT_MAX_PAGES) -> DataFrame:
    m = _parsed_members(Tables(spark, data_dir))
    return m.select("zip_path", "member_name", txt.concat_pages("pages", max_pages).alias("joined"))


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _parsed_members(Tables(spark, data_dir))
    return m.select("zip_path", "member_name", txt.normalize_whitespace(txt.concat_pages("pages")).alias("normalized"))


def truncate_text(spark: SparkSession, data_dir: str, max_chars: int = txt.DEFAULT_MAX_CHARS) -> DataFrame:
    m = _parsed_members(Tables(spark, data_dir))
    return m.select(
        "zip_path", "member_name", txt.truncate_text(txt.normalize_whitespace(txt.concat_pages("pages")), max_chars).alias("truncated")
    )


def clean_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _parsed_members(Tables(spark, data_dir)).select("zip_path", "member_name", F.array_join("pages", "").alias("_raw"))
    return txt.clean_encoding(m, "_raw", "cleaned").select("zip_path", "member_name", "cleaned")


def extract_pdf_text(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ext.extract_pdf_text(t.pdf_members, _eligible(t))


def quarantine_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each member and archive could be read; failures also go to the errors table of a new store."""
    t = Tables(spark, data_dir)
    outcomes = materialize(ext.all_outcomes(t.pdf_members, _eligible(t)).select("zip_path", "member_name", "error"), "outcomes")
    _store(spark, t, "quarantine").append_errors(0, ext.label_failures(outcomes))
    return ext.quarantine(outcomes).select("zip_path", "member_name", "ok")


def label_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ext.label_failures(ext.all_outcomes(t.pdf_members, _eligible(t)))


def dedupe_documents(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = ing.keyed_pdf_rows(t.pdf_members, t.archive_files, t.deny_list, root)
    fresh = ing.fresh_documents(ing.member_outcomes(rows, _settings(root)))
    return fresh.select(F.col("rel_path").alias("zip_path"), "pdf_filename", "member_name", "text")


# --- ingest and the store --------------------------------------------------

def _store(spark: SparkSession, t: Tables, kind: str) -> DocumentStore:
    return DocumentStore(spark, new_run_dir(spark, kind), t.doc_catalog, t.doc_text)


def ingest_archives(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    t = Tables(spark, data_dir)
    return ing.ingest_archives(_store(spark, t, "ingest"), t.pdf_members, t.archive_files, t.deny_list, _settings(root))


def resume_ingest(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    t = Tables(spark, data_dir)
    return ing.pending_members(t.pdf_members, t.archive_files, t.deny_list, t.doc_catalog, root).select(
        "zip_path", "member_name", "rel_path", "pdf_filename"
    )


def assign_document_ids(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    t = Tables(spark, data_dir)
    docs, _ = ing.plan_ingest(t.pdf_members, t.archive_files, t.deny_list, t.doc_catalog, t.doc_text, _settings(root))
    return docs.select("zip_path", "pdf_filename", "id", "created_at")


def build_provenance(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT, retry: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    docs, _ = ing.plan_ingest(t.pdf_members, t.archive_files, t.deny_list, t.doc_catalog, t.doc_text, _settings(root, retry))
    return docs.select("zip_path", "pdf_filename", "metadata")


def documents_exist(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    t = Tables(spark, data_dir)
    members = arc.with_document_key(arc.read_archive_members(t.pdf_members, _eligible(t)), root)
    return cat.mark_stored(members, t.doc_catalog).select("zip_path", "member_name", "stored")


def ingest_summary(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    t = Tables(spark, data_dir)
    scanned = arc.scan_archives(t.archive_files)
    eligible = _eligible(t)
    members = arc.with_document_key(arc.read_archive_members(t.pdf_members, eligible), root)
    present = cat.mark_stored(members, t.doc_catalog).where("stored")
    settings = _settings(root)
    # Extraction is the costly step: its outcomes are written once and both counts read them.
    outcomes = materialize(
        ing.ingest_outcomes(t.pdf_members, t.archive_files, t.deny_list, t.doc_catalog, settings), "ingest-outcomes"
    )
    docs, failures = ing.documents_and_failures(outcomes, cat.stored_ids(t.doc_catalog, t.doc_text), settings)
    count = F.count(F.lit(1))
    return spark.range(1).select(
        scanned.agg(count).scalar().alias("archives_seen"),
        (scanned.agg(count).scalar() - eligible.agg(count).scalar()).alias("archives_skipped"),
        eligible.where(F.col("length") <= 0).agg(count).scalar().alias("archives_failed"),
        docs.agg(count).scalar().alias("pdfs_stored"),
        present.agg(count).scalar().alias("pdfs_present"),
        failures.where(F.col("stage") == "extract").agg(count).scalar().alias("pdfs_failed"),
    )


def stream_ingest(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    t = Tables(spark, data_dir)
    store = _store(spark, t, "stream-ingest")
    stored = _stream_ingest(
        spark, data_dir, t.pdf_members, t.deny_list, store, _settings(root),
        f"{store.path}/checkpoint", file_pattern="archive_files.parquet",
    )
    sizes = meta.extract_metadata("metadata")
    return stored.select(
        "id", "zip_path", "pdf_filename", "content",
        sizes["file_size"].alias("file_size"), sizes["pages_count"].alias("pages_count"), "metadata",
    )


def append_documents(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    t = Tables(spark, data_dir)
    fresh = mnt.fresh_extraction(t.pdf_members, t.archive_files, t.deny_list, _settings(root))
    return mnt.append_documents(_store(spark, t, "append"), fresh, _settings(root))


def upsert_documents(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    t = Tables(spark, data_dir)
    fresh = mnt.fresh_extraction(t.pdf_members, t.archive_files, t.deny_list, _settings(root))
    return mnt.upsert_documents(spark, fresh, t.doc_catalog, t.doc_text, _settings(root), new_run_dir(spark, "upsert"))


def stale_texts(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    t = Tables(spark, data_dir)
    fresh = mnt.fresh_extraction(t.pdf_members, t.archive_files, t.deny_list, _settings(root))
    return mnt.stale_texts(fresh, t.doc_catalog, t.doc_text)


def write_error_log(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """Append this run's failures to an error log folder; return the appended blocks."""
    t = Tables(spark, data_dir)
    _, failures = ing.plan_ingest(t.pdf_members, t.archive_files, t.deny_list, t.doc_catalog, t.doc_text, _settings(root))
    run = new_run_dir(spark, "error-log")
    failures.write.parquet(f"{run}/failures")
    written = spark.read.parquet(f"{run}/failures")
    elog.append_error_log(written, f"{run}/log")
    return elog.error_blocks(written).select("zip_path", "pdf_filename", "error", "block")


# --- the lasting library ------------------------------------------------------

def _library(t: Tables, path: str | None, contents: bool = True) -> Library:
    """The library at ``path``, begun with the stored tables if there is none; a new one without a path."""
    library = Library(t.spark, path or new_run_dir(t.spark, "library"))
    if not library.version:
        library.append(catalog=t.doc_catalog, **({"contents": t.doc_text} if contents else {}))
    return library


def ingest_zip_files(spark: SparkSession, data_dir: str, inbox: str = DEFAULT_INBOX, library_path: str | None = None) -> DataFrame:
    """Read the PDFs inside ZIP archives given as bytes, store each new document once, and return what became of every PDF.

    Failures go to the library's error records.  With the ``library_path`` of an earlier run, only new documents are stored.
    """
    t = Tables(spark, data_dir)
    library = Library(spark, library_path or new_run_dir(spark, "library"))
    outcomes = materialize(zip_outcomes(t.zip_files), "zip-outcomes")
    ing.store_outcomes(library, outcomes, _settings(inbox))
    return outcomes.select(
        txt.relative_path("zip_path", inbox).alias("zip_path"), "member_name", F.col("text").alias("content"), "file_size", "pages_count", "error"
    )


def search_pdf_pages(spark: SparkSession, data_dir: str, inbox: str = DEFAULT_INBOX, library_path: str | None = None) -> DataFrame:
    """Answer every search request with the best single pages of the PDFs in ZIP archives, whole documents included.

    With the ``library_path`` of an earlier run, only new archives are read, and the saved page index is opened again.
    """
    t = Tables(spark, data_dir)
    library = Library(spark, library_path or new_run_dir(spark, "page-library"))
    store_pages(library, t.zip_files)
    return search_pages(library, t.search_requests, inbox)


def update_and_search(spark: SparkSession, data_dir: str, query: str = "pour OR mit", limit: int = rk.DEFAULT_K,
                      library_path: str | None = None, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """Bring the library up to date with the archives, then answer a query from it."""
    t = Tables(spark, data_dir)
    library = _library(t, library_path)
    mnt.update_library(library, mnt.fresh_extraction(t.pdf_members, t.archive_files, t.deny_list, _settings(root)), _settings(root))
    return srch.search_library(library, query, limit)


def backfill_ingest(spark: SparkSession, data_dir: str, library_path: str | None = None, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """Ingest the archives month by month, and report how the library grows.

    With a ``library_path``, a backfill that was stopped goes on with the first month that is not logged there.
    """
    t = Tables(spark, data_dir)
    return backfill_months(_library(t, library_path, contents=False), t.pdf_members, t.archive_files, t.deny_list, _settings(root))


def repair_store(spark: SparkSession, data_dir: str, library_path: str | None = None, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """Mend lost texts and broken metadata from the archives, set texts without a document aside, and report each case."""
    t = Tables(spark, data_dir)
    fresh = mnt.fresh_extraction(t.pdf_members, t.archive_files, t.deny_list, _settings(root))
    return repair_library(_library(t, library_path), fresh, _settings(root))


# --- catalog reports ---------------------------------------------------------

def last_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.last_entry(Tables(spark, data_dir).doc_catalog)


def catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cat.catalog_stats(t.doc_catalog, t.doc_text)


def audit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cat.audit_catalog(t.doc_catalog, t.doc_text)


def catalog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.stored_size(spark, {name: table_path(data_dir, name) for name in ("doc_catalog", "doc_text")})


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cat.snapshot_tables(spark, {"doc_catalog": t.doc_catalog, "doc_text": t.doc_text}, new_run_dir(spark, "snapshot"))


def archive_basename(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).doc_catalog.select("id", txt.archive_basename("zip_path").alias("archive"))


def extract_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    m = meta.extract_metadata("metadata")
    return Tables(spark, data_dir).doc_catalog.select("id", m["file_size"].alias("file_size"), m["pages_count"].alias("pages_count"))


def merge_metadata(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    t = Tables(spark, data_dir)
    keyed = arc.with_document_key(t.pdf_members.select("zip_path", "member_name", "file_size", "pages_count"), root)
    sizes = cat.dedupe_documents(keyed, order_col="member_name").select(
        F.col("rel_path").alias("zip_path"), "pdf_filename", "file_size", "pages_count"
    )
    joined = t.doc_catalog.join(sizes, ["zip_path", "pdf_filename"], "left")
    return joined.select("id", meta.merge_metadata("metadata", "file_size", "pages_count").alias("merged"))


# --- error logs and retry ------------------------------------------------------

def read_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return elog.read_error_log(Tables(spark, data_dir).error_log_lines)


def filter_retryable_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return elog.filter_retryable_errors(read_error_log(spark, data_dir))


def find_missing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    paths = t.archive_files.select(F.col("path").alias("zip_path"))
    return filter_retryable_errors(spark, data_dir).join(paths, "zip_path", "left_anti").select(
        "log_file", "first_line_id", "zip_path", "pdf_filename"
    )


def resolve_document_ids(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    t = Tables(spark, data_dir)
    recs = rty.retry_records(t.error_log_lines, root).select(
        "log_file", "first_line_id", "rel_path", F.col("key_name").alias("pdf_filename")
    )
    return cat.resolve_document_ids(recs, t.doc_catalog).select("log_file", "first_line_id", "rel_path", "pdf_filename", "id")


def infer_root_directory(spark: SparkSession, data_dir: str, marker: str | None = None) -> DataFrame:
    return rty.infer_root_directory(filter_retryable_errors(spark, data_dir), marker)


def _retry_plan(spark: SparkSession, t: Tables, root: str):
    return rty.plan_retry(t.error_log_lines, t.archive_files, t.pdf_members, t.doc_catalog, t.doc_text, _settings(root))


def retry_failed(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """Retry logged failures: store what now extracts, rewrite the report, return one outcome per record."""
    t = Tables(spark, data_dir)
    store = _store(spark, t, "retry")
    outcomes, docs = _retry_plan(spark, t, root)
    outcomes.write.parquet(f"{store.path}/outcomes")
    docs.write.parquet(f"{store.path}/staging/documents")
    store.append_batch(store.next_batch_id(), spark.read.parquet(f"{store.path}/staging/documents"))
    written = spark.read.parquet(f"{store.path}/outcomes")
    elog.write_retry_report(
        written.where(F.col("outcome").isin("failed", "archive_missing")), f"{store.path}/retry_report"
    )
    return written.select("log_file", "zip_path", "pdf_filename", "error", "outcome", "new_error")


def retry_summary(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    outcomes, _ = _retry_plan(spark, Tables(spark, data_dir), root)
    return rty.retry_summary(outcomes)


def running_progress(spark: SparkSession, data_dir: str, n: int = 10, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    outcomes, _ = _retry_plan(spark, Tables(spark, data_dir), root)
    return rty.running_progress(outcomes, n)


def write_retry_report(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    outcomes, _ = _retry_plan(spark, Tables(spark, data_dir), root)
    # Written once: the report reads the failing records for its total, its blocks and its result.
    failing = materialize(outcomes.where(F.col("outcome").isin("failed", "archive_missing")), "retry-failing")
    return elog.write_retry_report(failing, f"{new_run_dir(spark, 'retry-report')}/report")


# --- request checks -----------------------------------------------------------

def malformed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search requests whose query is blank or malformed, with the parser's message.

    These requests get no hits; this job says why, so the service can answer
    the user instead of returning an empty page.
    """
    return srch.malformed_requests(Tables(spark, data_dir).search_requests)


def rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed search requests asking for a page outside 1..ceil(hits / 5), with the page count."""
    t = Tables(spark, data_dir)
    _, rejected = srch.request_pages(t.search_requests, t.doc_catalog, t.doc_text, _index(t))
    return rejected


def query_plan_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed leaves of each distinct search query with their terms, to see why it matches what it does."""
    t = Tables(spark, data_dir)
    return srch.query_plan_terms(t.search_requests, _index(t))


def index_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postings and the prefix postings, and report the rows and bytes of both tables."""
    out = new_run_dir(spark, "index")
    paths = {name: f"{out}/{name}" for name in ("postings", "prefix_postings")}
    idx.write_postings(idx.postings_from_text(Tables(spark, data_dir).doc_text), paths["postings"])
    postings = idx.read_postings(spark, paths["postings"])
    idx.write_postings(idx.build_prefix_postings(postings), paths["prefix_postings"], key="prefix")
    rows = [idx.read_postings(spark, path).agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name)) for name, path in paths.items()]
    return rows[0].unionByName(rows[1]).join(cat.stored_size(spark, paths), "table_name").select("table_name", "rows", "bytes")


def archive_coverage(spark: SparkSession, data_dir: str, root: str = DEFAULT_ARCHIVE_ROOT) -> DataFrame:
    """How much of each archive is stored, pending, failed or lost, so that gaps and vanished archives stand out."""
    t = Tables(spark, data_dir)
    return cov.archive_coverage(t.archive_files, t.pdf_members, t.deny_list, t.doc_catalog, root)
