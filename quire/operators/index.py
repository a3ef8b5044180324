"""The positional inverted index, built from stored text with Spark.

``postings`` has one row per (term, document): ``tf`` occurrences, the
document's token count ``dl`` and the ascending ``positions``.  It is the
only input of matching and scoring; a hot term such as 'the' is spread over
many rows (one per document), never one list per term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.analysis import folded_tokens, raw_tokens, stem, stem_token
from quire.session import ship_package

PREFIX_LENGTHS = (2, 3, 4)
#: Texts whose index entries a task makes at a time.
TEXTS_AT_ONCE = 500
_ENTRY = "id bigint, tf int, dl int, positions array<int>"


def spread(df: DataFrame) -> DataFrame:
    """Repartition only when the scan gives fewer tasks than the cluster has cores.

    A few large row groups would otherwise tokenise on a few cores; a scan
    that is already wide is left alone, so no extra shuffle of the text is
    paid at scale.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def document_lengths(doc_text: DataFrame) -> DataFrame:
    """Token count of every stored text (0 for null or empty content); no stemming needed."""
    return doc_text.select("id", F.coalesce(F.size(folded_tokens("content")), F.lit(0)).alias("dl"))


def tokenize_documents(doc_text: DataFrame) -> DataFrame:
    """Analysed tokens with positions: (id, pos, token), plus the document length ``dl``."""
    docs = spread(doc_text.select("id", "content").where(F.col("content").isNotNull()))
    toks = docs.select("id", folded_tokens("content").alias("_toks"))
    # Each element carries its position and the document length, so the
    # generator never has to carry the whole token array along every row.
    entries = F.transform(
        F.col("_toks"),
        lambda t, i: F.struct(i.alias("pos"), t.alias("_folded"), F.size(F.col("_toks")).alias("dl")),
    )
    exploded = toks.select("id", F.inline(entries))
    return exploded.select("id", F.col("pos").cast("int").alias("pos"), stem(F.col("_folded")).alias("token"), "dl")


def fold_vocabulary(doc_text: DataFrame) -> DataFrame:
    """Distinct case-folded tokens with their accent-free form."""
    docs = spread(doc_text.select("content").where(F.col("content").isNotNull()))
    tokens = docs.select(F.explode(raw_tokens("content")).alias("token")).distinct()
    from quire.functions.analysis import fold_accents

    return tokens.select("token", fold_accents(F.col("token")).alias("folded"))


def stem_vocabulary(doc_text: DataFrame) -> DataFrame:
    """Distinct folded tokens with their stem, each stemmed once."""
    docs = spread(doc_text.select("content").where(F.col("content").isNotNull()))
    tokens = docs.select(F.explode(folded_tokens("content")).alias("token")).distinct()
    return tokens.select("token", stem(F.col("token")).alias("stem"))


def _analysed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts given as ``id`` and folded ``words``, with the stems of the words as one string; texts without a word are left out."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            sizes = pc.list_value_length(part["words"]).to_numpy(zero_copy_only=False).astype(np.int64)
            words = part["words"].flatten().dictionary_encode()
            stems = pa.array([stem_token(w) for w in words.dictionary.to_pylist()], pa.string()).take(words.indices)
            offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
            joined = pc.binary_join(pa.ListArray.from_arrays(offsets, stems), " ")
            yield pa.RecordBatch.from_arrays([part["id"], joined], ["id", "words"]).filter(pa.array(sizes > 0))


def _entries(batches: Iterator[pa.RecordBatch], lengths: tuple[int | None, ...] = (None,)) -> Iterator[pa.RecordBatch]:
    """The index entries of analysed texts, some texts at a time: of whole terms (None), or of their prefixes of some lengths."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            words = pc.split_pattern(part["words"], " ")
            sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
            terms = words.flatten().dictionary_encode()
            texts = np.repeat(np.arange(len(part)), sizes)
            places = np.arange(len(texts)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            for length in lengths:
                keys = (terms.dictionary if length is None else pc.utf8_slice_codeunits(terms.dictionary, 0, length)).dictionary_encode()
                key, text, place = keys.indices.to_numpy()[terms.indices.to_numpy()], texts, places
                if length is not None:
                    long = pc.utf8_length(terms.dictionary).to_numpy()[terms.indices.to_numpy()] >= length
                    key, text, place = key[long], text[long], place[long]
                order = np.lexsort((key, text))
                key, text = key[order], text[order]
                first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]))[:len(key)])
                offsets = np.append(first, len(key)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    keys.dictionary.take(pa.array(key[first])), part["id"].take(pa.array(text[first])), pa.array(np.diff(offsets)),
                    pa.array(sizes[text[first]].astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(place[order].astype(np.int32))),
                ], ["term" if length is None else "prefix", "id", "tf", "dl", "positions"])


def _folded_texts(doc_text: DataFrame) -> DataFrame:
    ship_package(doc_text.sparkSession)
    docs = spread(doc_text.select("id", "content").where(F.col("content").isNotNull()))
    return docs.select(F.col("id").cast("bigint").alias("id"), folded_tokens("content").alias("words"))


def analysed_texts(doc_text: DataFrame) -> DataFrame:
    """(id, words): the terms of each text in order, separated by spaces.  A text without a term has no row.

    It is the smallest form of a text that a search can read, far smaller than the text's index entries.
    """
    return _folded_texts(doc_text).mapInArrow(_analysed, "id bigint, words string")


def postings_of_texts(texts: DataFrame) -> DataFrame:
    """Postings (term, id, tf, dl, positions) of ``analysed_texts``.  A text's entries are made in one place, so none is exchanged."""
    return texts.mapInArrow(_entries, f"term string, {_ENTRY}")


def prefix_postings_of_texts(texts: DataFrame, lengths=PREFIX_LENGTHS) -> DataFrame:
    """The rows of ``build_prefix_postings``, made of ``analysed_texts`` without an exchange."""
    return texts.mapInArrow(lambda batches: _entries(batches, tuple(lengths)), f"prefix string, {_ENTRY}")


def postings_from_text(doc_text: DataFrame) -> DataFrame:
    """Postings (term, id, tf, dl, positions) of texts with unique ids.  A text's entries are made in one place, so no token is exchanged."""
    return _folded_texts(doc_text).mapInArrow(lambda batches: _entries(_analysed(batches)), f"term string, {_ENTRY}")


def build_prefix_postings(postings: DataFrame, lengths=PREFIX_LENGTHS) -> DataFrame:
    """Postings of term prefixes: (prefix, id, tf, dl, positions) for each length in ``lengths``."""
    lens = F.array(*[F.lit(n) for n in lengths])
    with_len = postings.select("*", F.explode(lens).alias("_len")).where(F.length("term") >= F.col("_len"))
    keyed = with_len.select(F.substring("term", 1, F.col("_len")).alias("prefix"), "id", "dl", "tf", "positions")
    return keyed.groupBy("prefix", "id", "dl").agg(
        F.sum("tf").cast("int").alias("tf"),
        F.array_sort(F.flatten(F.collect_list("positions"))).alias("positions"),
    ).select("prefix", "id", "tf", "dl", "positions")


def corpus_stats(doc_text: DataFrame) -> DataFrame:
    """One row: ``n_docs`` (every stored text row) and ``avgdl`` (tokens per row)."""
    return length_stats(document_lengths(doc_text))


def length_stats(lengths: DataFrame) -> DataFrame:
    """The corpus figures from the length of every text."""
    return lengths.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("dl").alias("n_tokens"),
    ).select(
        "n_docs",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.when(F.col("n_docs") > 0, F.coalesce("n_tokens", F.lit(0)) / F.col("n_docs")).otherwise(F.lit(0.0)).alias("avgdl"),
    )


def term_statistics(postings: DataFrame, stats: DataFrame) -> DataFrame:
    """Per term: document frequency ``df``, with ``n_docs`` and ``avgdl`` repeated.

    The corpus figures are scalar subqueries: computed once, inlined as values.
    """
    dfreq = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return dfreq.select(
        "term", "df",
        stats.select("n_docs").scalar().alias("n_docs"),
        stats.select("avgdl").scalar().alias("avgdl"),
    )


def vocabulary(postings: DataFrame) -> DataFrame:
    """Distinct indexed terms."""
    return postings.select("term").distinct()


def write_postings(postings: DataFrame, path: str, partitions: int | None = None, key: str = "term") -> None:
    """Save postings clustered by term.

    Range partitioning on (term, id) splits a hot term across files by
    document id; sorting within files lets Parquet row-group statistics skip
    everything but the queried terms.
    """
    n = partitions or postings.sparkSession.sparkContext.defaultParallelism
    (
        postings.repartitionByRange(n, key, "id")
        .sortWithinPartitions(key, "id")
        .write.mode("overwrite")
        .parquet(path)
    )


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
