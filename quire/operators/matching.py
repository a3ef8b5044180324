"""Full-text matching and BM25 scoring over the postings, for a table of queries.

Input is a DataFrame with one row per distinct query string (``qkey``).  Each
query is parsed once (see ``quire.plans.query_syntax``); every later step is
a Spark join, aggregation or array expression:

1. leaves are analysed exactly like stored text and exploded to tokens;
2. prefix tokens expand to the indexed terms that start with them, through an
   equi-join on the term's first (up to) four characters;
3. leaf terms join the postings on ``term``, once per distinct word or phrase
   (``sought``), however many queries hold it;
4. single-term leaves need no positions; phrases, '^' and NEAR leaves compare
   position arrays (``array_intersect`` of shifted positions);
5. per (query, document) the expression tree is evaluated from the set of
   matched nodes, and BM25 sums the leaves whose whole path to the root is
   true (so leaves under NOT, or in a branch that failed, add nothing).

Hot terms stay spread out: postings hold one row per (term, document), and
every aggregation is keyed by the document as well as the query.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.analysis import folded_tokens, stem
from quire.operators.index import PREFIX_LENGTHS, analysed_texts, corpus_stats, postings_from_text, postings_of_texts, spread, vocabulary
from quire.plans.query_syntax import parse_query_column
from quire.session import broadcast_if_small
from quire.session import materialize as materialize_table

K1 = 1.2
B = 0.75
IDF_FLOOR = 1e-6
PREFIX_KEY_CHARS = 4
# Most terms that a search hands to the index scan as a filter; beyond that the join alone selects.
MAX_PUSHED_TERMS = 1000


# The index built for each text table, with the state of the table's files at that time.
_BUILT: dict[tuple[str, str], tuple[tuple, "SearchIndex"]] = {}


@dataclass
class SearchIndex:
    """Postings plus the corpus figures BM25 needs (one-row ``stats``).

    With ``prefixes`` (see ``build_prefix_postings``), short prefixes are looked up there instead of being expanded to terms.
    ``contents`` are the texts that the index is of.
    """

    _postings: DataFrame | None
    stats: DataFrame
    _vocabulary: DataFrame | None = None
    prefixes: DataFrame | None = None
    contents: DataFrame | None = None
    _texts: DataFrame | None = None

    @classmethod
    def from_text(cls, doc_text: DataFrame, materialize: bool = True) -> "SearchIndex":
        """Build the index from stored text.

        With ``materialize`` the analysed texts are written once to the
        session's shared folder and read back, so tokenising and stemming run
        once however many branches of a search plan read them.  The postings
        are written when a search first reads them.
        """
        stats = corpus_stats(doc_text)
        texts = postings = None
        if materialize:
            texts = materialize_table(analysed_texts(doc_text), "analysed-texts")
            # One row of two figures: fixed as literals so later plans never rescan the text.
            row = stats.first()
            stats = doc_text.sparkSession.createDataFrame(
                [(int(row["n_docs"]), int(row["n_tokens"]), float(row["avgdl"]))],
                "n_docs bigint, n_tokens bigint, avgdl double",
            )
        else:
            postings = postings_from_text(doc_text)
        return cls(postings, stats, contents=doc_text, _texts=texts)

    @classmethod
    def for_table(cls, spark: SparkSession, text_path: str) -> "SearchIndex":
        """The index of the stored text table at ``text_path``, built once and again whenever the table's files change.

        Only the names, times and sizes of the files are looked at to find out.
        """
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(text_path)
        state = tuple(files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first())
        key = (spark.sparkContext.applicationId, text_path)
        if key not in _BUILT or _BUILT[key][0] != state:
            _BUILT[key] = state, cls.from_text(spark.read.parquet(text_path))
        return _BUILT[key][1]

    @property
    def postings(self) -> DataFrame:
        """The index entries.  Each file is sorted by term, so a search reads only the parts that hold its terms."""
        if self._postings is None:
            self._postings = materialize_table(postings_of_texts(spread(self.texts())).sortWithinPartitions("term", "id"), "postings")
        return self._postings

    @postings.setter
    def postings(self, rows: DataFrame) -> None:
        self._postings = rows

    def vocabulary(self) -> DataFrame:
        """Distinct indexed terms, written once when the first prefix is looked up."""
        if self._vocabulary is None:
            self._vocabulary = materialize_table(vocabulary(self.postings), "vocabulary")
        return self._vocabulary

    def texts(self) -> DataFrame:
        """The analysed texts (see ``analysed_texts``), written once when they are first read."""
        if self._texts is None:
            self._texts = materialize_table(analysed_texts(self.contents), "analysed-texts")
        return self._texts


def query_frame(spark: SparkSession, *queries: str) -> DataFrame:
    """A table of query strings given as parameters."""
    return spark.createDataFrame([(q,) for q in queries], "qkey string")


def parse_queries(queries: DataFrame) -> DataFrame:
    """(qkey, plan): parse each distinct query once."""
    parsed = queries.select("qkey").distinct().select("qkey", parse_query_column(F.col("qkey")).alias("plan"))
    return parsed.cache()


def leaf_tokens(plans: DataFrame) -> DataFrame:
    """One row per analysed token of each leaf of each well-formed query.

    ``sought`` is alike for leaves that occur at the same places: the folded tokens after signs for '^', NEAR and '*'.
    """
    leaves = plans.where(F.col("plan.ok")).select("qkey", F.explode("plan.leaves").alias("l"))
    leaves = leaves.select(
        "qkey",
        F.col("l.leaf").alias("leaf"),
        F.col("l.node").alias("node"),
        F.col("l.prefix").alias("prefix"),
        F.col("l.initial").alias("initial"),
        F.col("l.near").alias("near"),
        folded_tokens(F.col("l.text")).alias("_toks"),
    )
    signs = [F.when(F.col("initial"), "^"), F.when(F.col("near") >= 0, "~"), F.when(F.col("prefix"), "*")]
    exploded = leaves.select(
        "qkey", "leaf", "node", "prefix", "initial", "near",
        F.concat_ws(" ", *signs, "_toks").alias("sought"),
        F.size("_toks").alias("k"),
        F.posexplode("_toks").alias("i", "_folded"),
    )
    return exploded.select(
        "qkey", "leaf", "node", "prefix", "initial", "near", "sought", "k", "i",
        stem(F.col("_folded")).alias("token"),
        (F.col("prefix") & (F.col("i") == F.col("k") - 1)).alias("is_prefix"),
    )


def expand_terms(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """Map each leaf token to indexed terms: itself, or every term it is a prefix of."""
    exact = tokens.where(~F.col("is_prefix")).withColumn("term", F.col("token"))
    pre = tokens.where(F.col("is_prefix")).withColumn(
        "_len", F.least(F.length("token"), F.lit(PREFIX_KEY_CHARS))
    ).withColumn("_key", F.substring("token", 1, F.col("_len")))
    keyed_vocab = vocab.select(
        "term", F.explode(F.sequence(F.lit(1), F.least(F.length("term"), F.lit(PREFIX_KEY_CHARS)))).alias("_len")
    ).withColumn("_key", F.substring("term", 1, F.col("_len")))
    expanded = pre.join(keyed_vocab, ["_len", "_key"]).where(F.col("term").startswith(F.col("token")))
    return exact.unionByName(expanded.drop("_len", "_key"))


def resolve_terms(plans: DataFrame, index: SearchIndex) -> DataFrame:
    """Leaf tokens with their indexed terms, written once; only prefixes need the vocabulary.

    ``stored_prefix`` marks prefixes that the index holds entries of, so that they need no expansion.
    """
    stored = F.col("is_prefix") & F.length("token").isin(*PREFIX_LENGTHS) if index.prefixes is not None else F.lit(False)
    tokens = materialize_table(leaf_tokens(plans).withColumn("stored_prefix", stored), "query-tokens")
    direct = tokens.withColumn("term", F.col("token"))
    if tokens.where("is_prefix and not stored_prefix").isEmpty():
        return direct
    expanded = expand_terms(tokens.where("not stored_prefix"), index.vocabulary())
    return materialize_table(expanded.unionByName(direct.where("stored_prefix")), "query-terms")


def queried_postings(index: SearchIndex, terms: DataFrame) -> DataFrame:
    """Index entries of ``terms``, chosen by a filter that the scan can use unless there are very many terms."""
    found = few_terms(terms)
    tables = [(index.postings, False)]
    if index.prefixes is not None:
        tables.append((index.prefixes.withColumnRenamed("prefix", "term"), True))
    tables = [rows.withColumn("stored_prefix", F.lit(stored)) for rows, stored in tables]
    return reduce(DataFrame.unionByName, [t if found is None else t.where(F.col("term").isin(found)) for t in tables])


def few_terms(terms: DataFrame) -> list[str] | None:
    """The distinct terms of a batch of queries, or None for more than ``MAX_PUSHED_TERMS``."""
    found = [r["term"] for r in terms.select("term").distinct().limit(MAX_PUSHED_TERMS + 1).collect()]
    return found if len(found) <= MAX_PUSHED_TERMS else None


def _positions_of(parts: Column, j) -> Column:
    return F.array_sort(F.flatten(F.transform(F.filter(parts, lambda x: x["i"] == j), lambda x: x["positions"])))


def phrase_starts(parts: Column, k: Column) -> Column:
    """Start positions p where token j of the phrase is at p + j for every j."""
    first = _positions_of(parts, 0)
    chained = F.aggregate(
        F.sequence(F.lit(1), k - 1),
        first,
        lambda acc, j: F.array_intersect(acc, F.transform(_positions_of(parts, j), lambda q: q - j)),
    )
    return F.when(k > 1, chained).otherwise(first)


def sought_matches(terms: DataFrame, index: SearchIndex) -> DataFrame:
    """(sought, id, dl, tf, starts) for every distinct word, prefix or phrase that occurs in a document.

    ``starts`` is only kept for positional ones (phrases, '^', NEAR).  Only
    the kinds that occur are planned, so a plain word costs one scan.
    ``terms`` is read several times and should be a written table.
    """
    terms = terms.select(
        "sought", "prefix", "initial", (F.col("near") >= 0).alias("grouped"), "k", "i", "term", "stored_prefix"
    ).distinct()
    joined = terms.join(queried_postings(index, terms), ["term", "stored_prefix"])
    positional = (F.col("k") > 1) | F.col("initial") | F.col("grouped")
    kind = F.when(positional, "positional").when(F.col("prefix"), "prefixed").otherwise("exact")
    kinds = {r["kind"] for r in terms.select(kind.alias("kind")).distinct().collect()} or {"exact"}
    exact = joined.where(~positional & ~F.col("prefix")).select(
        "sought", "id", "dl", "tf", F.lit(None).cast("array<int>").alias("starts")
    )
    prefixed = (
        joined.where(~positional & F.col("prefix"))
        .groupBy("sought", "id", "dl")
        .agg(F.sum("tf").cast("int").alias("tf"))
        .withColumn("starts", F.lit(None).cast("array<int>"))
    )
    parts = joined.where(positional).groupBy("sought", "k", "initial", "id", "dl").agg(
        F.collect_list(F.struct("i", "positions")).alias("_parts")
    )
    starts = phrase_starts(F.col("_parts"), F.col("k"))
    starts = F.when(F.col("initial"), F.filter(starts, lambda p: p == 0)).otherwise(starts)
    phrases = parts.select(
        "sought", "id", "dl", F.size(starts).cast("int").alias("tf"), starts.alias("starts")
    ).where(F.col("tf") > 0)
    branches = {"exact": exact, "prefixed": prefixed, "positional": phrases}
    return reduce(DataFrame.unionByName, [branches[k] for k in sorted(kinds)])


def query_leaves(terms: DataFrame) -> DataFrame:
    """The leaves of each query with what they look for: qkey, leaf, node, near, k, sought."""
    return terms.select("qkey", "leaf", "node", "near", "k", "sought").distinct()


@F.pandas_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
def _starts_in_groups(starts: pd.Series, lengths: pd.Series, distance: pd.Series) -> pd.Series:
    """Arrow UDF: see ``near_occurrences``."""
    return pd.Series([
        list(s) if pd.isna(d) else starts_in_groups(s, k, int(d)) for s, k, d in zip(starts, lengths, distance)
    ])


def starts_in_groups(starts, lengths, distance: int) -> list[np.ndarray]:
    """Of each phrase's sorted starts, those that belong to a group.

    A group takes one occurrence of every phrase; with the earliest starting at u (length k), every other must start in
    [u, u + k + distance].  Only the next start of each other phrase decides whether u begins a group, and only the last
    such u before a start whether that start lies in one, so the work grows with the number of occurrences.
    """
    starts = [np.asarray(s, dtype=np.int64) for s in starts]
    inside = [np.zeros(len(s), dtype=bool) for s in starts]
    for a, (own, k) in enumerate(zip(starts, lengths)):
        begins = np.ones(len(own), dtype=bool)
        for b, other in enumerate(starts):
            if b != a:
                following = np.searchsorted(other, own)
                begins &= following < len(other)
                begins[begins] &= other[following[begins]] - own[begins] <= k + distance
        inside[a] |= begins
        first = own[begins]
        for b, other in enumerate(starts):
            if b != a and len(first):
                latest = np.searchsorted(first, other, side="right") - 1
                inside[b] |= (latest >= 0) & (other - first[latest] <= k + distance)
    return [s[kept] for s, kept in zip(starts, inside)]


def near_occurrences(phrases: Column, distance: Column) -> Column:
    """Per phrase of a NEAR group (leaf, k, starts): its occurrences that belong to a valid group; all without a distance."""
    kept = _starts_in_groups(phrases["starts"], phrases["k"], distance)
    return F.arrays_zip(phrases["leaf"], phrases["k"], kept).cast("array<struct<leaf:int,k:int,starts:array<int>>>")


def near_matches(found: DataFrame) -> DataFrame:
    """Rows of NEAR phrases re-counted inside their groups; groups that fail give nothing."""
    groups = (
        found.where(F.col("near") >= 0)
        .groupBy("qkey", "near", "node", "distance", "size", "id", "dl")
        .agg(F.collect_list(F.struct("leaf", "k", "starts")).alias("_phrases"))
        .where(F.size("_phrases") == F.col("size"))
    )
    counted = groups.select(
        "qkey", "node", "id", "dl", F.explode(near_occurrences(F.col("_phrases"), F.col("distance"))).alias("r")
    )
    return counted.select(
        "qkey", F.col("r.leaf").alias("leaf"), "node", "id", "dl", F.size("r.starts").cast("int").alias("tf")
    ).where(F.col("tf") > 0)


def inverse_frequency(n_docs: Column, n: Column) -> Column:
    raw = F.log((n_docs - n + F.lit(0.5)) / (n + F.lit(0.5)))
    return F.when(raw <= 0, F.lit(IDF_FLOOR)).otherwise(raw)


@dataclass
class PreparedQueries:
    """A batch of queries resolved against an index, each step computed once.

    ``terms`` (leaf tokens mapped to indexed terms) and ``matches`` (the
    documents of each distinct word or phrase) are written once to the shared
    folder, because scoring, document frequencies, NEAR groups and
    highlighting read them.  Their size doesn't grow with repeated words.
    """

    plans: DataFrame
    terms: DataFrame
    matches: DataFrame


def prepare_queries(queries: DataFrame, index: SearchIndex) -> PreparedQueries:
    plans = parse_queries(queries)
    terms = resolve_terms(plans, index)
    matches = materialize_table(sought_matches(terms, index), "query-matches")
    return PreparedQueries(plans, terms, matches)


def evaluate(queries: DataFrame | PreparedQueries, index: SearchIndex) -> DataFrame:
    """Documents satisfying each query, with BM25 scores (lower is better).

    Returns (qkey, id, score, leaves) where ``leaves`` lists the leaf numbers
    that contributed to the score (used for highlighting).
    """
    prepared = queries if isinstance(queries, PreparedQueries) else prepare_queries(queries, index)
    plans = prepared.plans
    matches = prepared.matches
    # n(p): documents of the whole corpus holding the leaf, before NEAR or boolean filters.
    doc_freq = matches.groupBy("sought").agg(F.count(F.lit(1)).alias("n_p"))
    nears = plans.where(F.col("plan.ok")).select("qkey", F.inline("plan.nears")).select("qkey", "near", "distance", "size")
    leaves = query_leaves(prepared.terms)
    # The leaves go to the matches, so that the documents of a frequent word stay spread over all tasks.
    leaves = broadcast_if_small(leaves.join(doc_freq, "sought").join(nears, ["qkey", "near"], "left"), counted=leaves)
    found = matches.join(leaves, "sought")
    plain = found.where(F.col("near") < 0).select("qkey", "leaf", "node", "n_p", "id", "dl", "tf")
    near = near_matches(found).join(leaves.select("qkey", "leaf", "n_p"), ["qkey", "leaf"])
    units = plain.unionByName(near)
    per_doc = units.groupBy("qkey", "id", "dl").agg(
        F.collect_set("node").alias("_true"),
        F.array_sort(F.collect_list(F.struct("leaf", "tf", "n_p"))).alias("_units"),
    )
    shapes = plans.where(F.col("plan.ok")).select(
        "qkey", F.col("plan.nodes").alias("_nodes"), F.col("plan.leaves").alias("_leaves")
    )
    scored = per_doc.join(shapes, "qkey")
    truth = F.aggregate(
        F.col("_nodes"),
        F.array().cast("array<boolean>"),
        lambda acc, n: F.concat(
            acc,
            F.array(
                F.when(n["op"].isin("leaf", "near"), F.array_contains(F.col("_true"), n["idx"]))
                .when(n["op"] == "and", F.element_at(acc, n["a"] + 1) & F.element_at(acc, n["b"] + 1))
                .when(n["op"] == "or", F.element_at(acc, n["a"] + 1) | F.element_at(acc, n["b"] + 1))
                .otherwise(F.element_at(acc, n["a"] + 1) & ~F.element_at(acc, n["b"] + 1))
            ),
        ),
    )
    scored = (
        scored.withColumn("_truth", truth)
        .where(F.element_at("_truth", -1))
        .withColumn("_n_docs", index.stats.select("n_docs").scalar())
        .withColumn("_avgdl", index.stats.select("avgdl").scalar())
    )
    n_docs = F.col("_n_docs")
    avgdl = F.col("_avgdl")

    def counts(u):
        anc = F.element_at(F.col("_leaves"), u["leaf"] + 1)["ancestors"]
        return F.forall(anc, lambda a: F.element_at(F.col("_truth"), a + 1))

    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / avgdl)

    def contrib(u):
        weight = inverse_frequency(n_docs, u["n_p"]) * u["tf"] * F.lit(K1 + 1) / (u["tf"] + norm)
        return F.when(counts(u), weight).otherwise(F.lit(0.0))

    total = F.aggregate(F.col("_units"), F.lit(0.0).cast("double"), lambda acc, u: acc + contrib(u))
    used = F.transform(F.filter(F.col("_units"), counts), lambda u: u["leaf"])
    return scored.select("qkey", "id", (-total).alias("score"), used.alias("leaves"))


def match_leaves(queries: DataFrame, index: SearchIndex) -> DataFrame:
    """Leaf-level matches (qkey, leaf, id, dl, tf): every occurrence count, before boolean logic."""
    plans = parse_queries(queries).where(F.col("plan.ok"))
    terms = resolve_terms(plans, index)
    return sought_matches(terms, index).join(broadcast_if_small(query_leaves(terms)), "sought").select("qkey", "leaf", "id", "dl", "tf")
