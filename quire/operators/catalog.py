"""Operators over the document catalog and the stored texts.

The catalog's natural key is (zip_path relative to the archive root,
percent-decoded pdf_filename); ``id`` is the surrogate key shared with the
contents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.metadata import is_json_object
from quire.operators.ordering import with_global_position

KEY = ["zip_path", "pdf_filename"]


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """(rel_path, pdf_filename, id) of every stored document."""
    return catalog.select(F.col("zip_path").alias("rel_path"), "pdf_filename", "id")


def dedupe_documents(docs: DataFrame, order_col: str = "member_name") -> DataFrame:
    """One row per key (rel_path, pdf_filename): the row with the smallest ``order_col``.

    An aggregate keyed by the document (never by the archive alone), so a
    huge archive spreads over many tasks.
    """
    cols = [c for c in docs.columns if c not in ("rel_path", "pdf_filename")]
    picked = docs.groupBy("rel_path", "pdf_filename").agg(
        F.min_by(F.struct(*cols), F.col(order_col)).alias("_row")
    )
    return picked.select("rel_path", "pdf_filename", "_row.*")


def mark_stored(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``stored``: whether the candidate's key is in the catalog (keys are unique there)."""
    keys = catalog_keys(catalog).select("rel_path", "pdf_filename", F.lit(True).alias("_stored"))
    return candidates.join(keys, ["rel_path", "pdf_filename"], "left").withColumn(
        "stored", F.coalesce(F.col("_stored"), F.lit(False))
    ).drop("_stored")


def not_stored(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    return candidates.join(catalog_keys(catalog).drop("id"), ["rel_path", "pdf_filename"], "left_anti")


def resolve_document_ids(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``id``: the catalog id of each record's key, or null."""
    return records.join(catalog_keys(catalog), ["rel_path", "pdf_filename"], "left")


def stored_ids(catalog: DataFrame, contents: DataFrame) -> DataFrame:
    """Every id in use, that of a text without a catalog row included."""
    return catalog.select("id").unionByName(contents.select("id"))


def assign_document_ids(new_docs: DataFrame, taken: DataFrame, created_at, order_cols=("rel_path", "pdf_filename")) -> DataFrame:
    """Give new documents ids max+1 .. max+n and one creation time.

    ``taken`` holds the ids in use (see :func:`stored_ids`).
    The rows are range-partitioned and sorted by key; each row's id is the
    highest one taken, plus the number of rows in earlier partitions (a
    prefix sum over one count per partition), plus its position in its
    partition.  No step puts all rows in one task, and the ids are the same
    on recomputation because the order is total.
    """
    max_id = taken.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("m")).scalar()
    with_pos = with_global_position(new_docs, list(order_cols), name="_pos")
    return with_pos.withColumn("id", (max_id + F.col("_pos")).cast("bigint")).withColumn(
        "created_at", F.lit(created_at).cast("timestamp")
    ).drop("_pos")


def last_entry(catalog: DataFrame) -> DataFrame:
    """The row with the largest id: (id, pdf_filename); no row when empty."""
    return catalog.orderBy(F.col("id").desc()).limit(1).select("id", "pdf_filename")


def catalog_stats(catalog: DataFrame, contents: DataFrame) -> DataFrame:
    """Stored documents and indexed texts, as one row."""
    docs = catalog.agg(F.count(F.lit(1)).alias("documents"))
    return docs.select("documents", contents.agg(F.count(F.lit(1))).scalar().alias("indexed"))


def audit_catalog(catalog: DataFrame, contents: DataFrame) -> DataFrame:
    """One row of consistency counts; ``ok`` when all are 0."""
    null_keys = catalog.where(
        F.col("id").isNull() | F.col("zip_path").isNull() | F.col("pdf_filename").isNull()
    ).agg(F.count(F.lit(1)))
    dup_keys = (
        catalog.where(F.col("zip_path").isNotNull() & F.col("pdf_filename").isNotNull())
        .groupBy("zip_path", "pdf_filename").count().where(F.col("count") > 1).agg(F.count(F.lit(1)))
    )
    cat_ids = catalog.select("id").where(F.col("id").isNotNull())
    txt_ids = contents.select("id")
    missing = cat_ids.join(txt_ids, "id", "left_anti").agg(F.count(F.lit(1)))
    orphans = txt_ids.join(cat_ids, "id", "left_anti").agg(F.count(F.lit(1)))
    bad_meta = catalog.where(F.col("metadata").isNotNull() & ~is_json_object("metadata")).agg(F.count(F.lit(1)))
    row = catalog.sparkSession.range(1).select(
        null_keys.scalar().alias("null_keys"),
        dup_keys.scalar().alias("duplicate_keys"),
        missing.scalar().alias("missing_text"),
        orphans.scalar().alias("orphan_text"),
        bad_meta.scalar().alias("bad_metadata"),
    )
    return row.withColumn(
        "ok",
        (F.col("null_keys") + F.col("duplicate_keys") + F.col("missing_text") + F.col("orphan_text") + F.col("bad_metadata")) == 0,
    )


def stored_size(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Bytes and MiB (one decimal) of each table's data files, from a binary file listing.

    Only ``length`` is read from the listing, so file contents are never loaded.
    """
    frames = []
    for name, path in tables.items():
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
            .select("length")
        )
        frames.append(listing.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes")).select(
            F.lit(name).alias("table_name"), "bytes"
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("mib", F.round(F.col("bytes") / F.lit(1048576.0), 1))


def table_digest(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and a ``digest`` that depends on every value and on repeats, but not on the order of rows.

    Two hashes of each row are added up, so every task passes on three numbers and no text is exchanged.
    """
    values = [c for name in df.columns for c in (F.col(f"`{name}`"), F.isnull(F.col(f"`{name}`")))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return df.agg(F.count(F.lit(1)).alias("rows"), F.concat_ws(":", F.count(F.lit(1)), *sums).alias("digest"))


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], backup_dir: str) -> DataFrame:
    """Copy each table to ``backup_dir/<name>`` and compare the copy with its source.

    Raises when a copy differs; returns (table_name, source_rows, copy_rows, equal).
    """
    rows = []
    for name, df in tables.items():
        target = f"{backup_dir}/{name}"
        df.write.mode("errorifexists").parquet(target)
        copy = spark.read.parquet(target)
        source = table_digest(df).select(F.col("rows").alias("source_rows"), F.col("digest").alias("_source"))
        check = table_digest(copy).join(source).select(
            F.lit(name).alias("table_name"), "source_rows", F.col("rows").alias("copy_rows"), (F.col("digest") == F.col("_source")).alias("equal")
        )
        rows.append(check)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    bad = out.where(~F.col("equal")).count()
    if bad:
        raise RuntimeError(f"{bad} snapshot copies differ from their source")
    return out


# Independent SQL statements of what the catalog reports return, over tables
# registered under their own names (doc_catalog, doc_text).

CATALOG_STATS_SQL = """
SELECT (SELECT count(*) FROM doc_catalog) AS documents,
       (SELECT count(*) FROM doc_text) AS indexed
"""

LAST_ENTRY_SQL = """
SELECT id, pdf_filename FROM doc_catalog ORDER BY id DESC LIMIT 1
"""

ARCHIVE_BASENAME_SQL = """
SELECT id, regexp_extract(zip_path, '[^/]*$') AS archive FROM doc_catalog
"""
