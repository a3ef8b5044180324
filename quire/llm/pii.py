"""Personal data in texts, and the words that would give it away.

Identifiers (e-mail and IP addresses, card and phone numbers) are found by pattern and check digits.  A text without
them can still reveal whom it is about, by words that elsewhere stand beside the same identifier.  How much
a word reveals is measured on the corpus: with p as shares of all documents, the pointwise mutual information
log(p(word, identifier) / (p(word) p(identifier))) is what the word tells about the identifier, whose whole information is
-log p(identifier).  A word that tells at least the share ``disclosure`` of it is a finding too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.columns import computed
from quire.session import broadcast_if_small, materialize

#: Kinds in the order in which findings at one place are listed: name, pattern, and a pattern that any text with a match has.
#: Repeats are possessive, which changes no match but keeps long runs linear.
KINDS = [
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    ("card", r"[0-9](?:[ -]?[0-9]){11,}+", "[0-9]"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
]
TERM = "term"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Characters on either side of an identifier whose words are weighed.
CONTEXT = 80
#: Share of an identifier's information that a word may tell.
DISCLOSURE = 0.9
#: Documents in which a word must stand beside an identifier before its share is estimated.
SUPPORT = 2
#: Matches whose places are worked out at a time.
PART = 256
#: Standard error of the first, rough count of a word's texts; a word is dropped only when the count is over twice what it may be.
ROUGH = 0.1
#: Bits of the sieve that passes every word that is a candidate, and few others.
SIEVE_BITS = 1 << 20


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(9, 15)

    def luhn(i):
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), luhn), F.lit(0), lambda a, x: a + x)
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def _places(text: Column, kind: str, order: int, pattern: Column | str, needs: Column) -> Column:
    """The matches of a pattern, and the stretches of text around them; none where ``needs`` is false."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    none = F.array().cast("array<string>")
    found = F.when(needs, F.regexp_extract_all(text, pattern, F.lit(0))).otherwise(none)
    around = F.when(needs, F.split(text, pattern, -1)).otherwise(none)
    return F.struct(F.lit(kind).alias("kind"), F.lit(order).alias("order"), found.alias("found"), around.alias("around"))


def _running(lengths: Column) -> Column:
    """The running totals of an array of numbers."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("ends"))
    return F.aggregate(lengths, empty, lambda a, n: F.struct((a["at"] + n).alias("at"), F.array_append(a["ends"], a["at"] + n).alias("ends")), lambda a: a["ends"])


def _with_spans(rows: DataFrame, name: str, places: list[Column]) -> DataFrame:
    """``rows`` with the column ``name``: start, order, end (exclusive, in code points), kind and value of each match of ``places``.

    Appending to an array copies it, so the lengths are first added up in parts of ``PART`` matches.
    """
    def parts(p):
        firsts = F.transform(F.sequence(F.lit(0), F.floor(F.size(p["found"]) / PART).cast("int")), lambda i: i * PART)
        return F.transform(firsts, lambda at: _running(F.transform(
            F.slice(p["found"], at + 1, F.lit(PART)), lambda x, i: F.length(x) + F.length(F.get(p["around"], at + i)))))

    def spans(p, k):
        before = F.get("before", k)
        ends = F.flatten(F.transform(F.get("parts", k), lambda q, i: F.transform(q, lambda e: e + F.coalesce(F.get(before, i - 1), F.lit(0)))))
        return F.transform(F.arrays_zip(p["found"].alias("x"), ends.alias("e")), lambda m: F.struct(
            (m["e"] - F.length(m["x"])).alias("start"), p["order"].alias("order"), m["e"].alias("end"), p["kind"].alias("kind"), m["x"].alias("value")))

    rows = computed(rows, places=F.array(*places))
    rows = computed(rows, parts=F.transform("places", parts))
    rows = computed(rows, before=F.transform("parts", lambda q: _running(F.transform(q, lambda r: F.coalesce(F.get(r, F.size(r) - 1), F.lit(0))))))
    return computed(rows, **{name: F.flatten(F.transform("places", spans))}).drop("places", "parts", "before")


def _with_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: the identifiers in each text, by start and kind."""
    places = [_places(F.col("text"), kind, order, pattern, F.col("text").rlike(needs)) for order, (kind, pattern, needs) in enumerate(KINDS)]

    def valid(span):
        return reduce(lambda rest, kind: F.when(span["kind"] == kind, _valid(kind, span["value"])).otherwise(rest), [k for k, *_ in KINDS], F.lit(False))

    return computed(_with_spans(docs, "found", places), spans=F.array_sort(F.filter("found", valid))).drop("found")


def _terms(text: Column) -> Column:
    """The distinct words of a text, in lower case."""
    # In lower case, the dotted capital I would be two characters, which no pattern finds in the text.
    return F.array_remove(F.array_distinct(F.split(F.lower(F.translate(text, "İ", "i")), r"[^\p{L}]+")), "")


def _seen(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows ``doc_id, key, words``: the distinct words, in order, of each text that a sieve made of ``terms`` lets through, if any."""
    # A fixed number of bits, so the sieve has one size for any number of terms.
    place = F.pmod(F.xxhash64("term"), F.lit(SIEVE_BITS))
    words = terms.select(F.shiftright(place, 6).cast("int").alias("i"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(term), {SIEVE_BITS}) & 63 as int))").alias("bit"))
    bits = dict(words.groupBy("i").agg(F.bit_or("bit")).collect())
    if not bits:
        return docs.select("doc_id", "key", F.array(F.lit("")).alias("words")).where("false")
    sieve = F.lit([bits.get(i, 0) for i in range(SIEVE_BITS // 64)]).cast("array<bigint>")
    hit = lambda w: F.getbit(F.get(sieve, F.shiftright(F.pmod(F.xxhash64(w), F.lit(SIEVE_BITS)), 6).cast("int")), F.pmod(F.xxhash64(w), F.lit(64)).cast("int")) == 1
    split = computed(docs.select("doc_id", "key", "text"), terms=_terms(F.col("text")))
    return computed(split, words=F.array_sort(F.filter("terms", hit))).select("doc_id", "key", "words").where(F.size("words") > 0)


def revealing_terms(docs: DataFrame, holders: DataFrame, disclosure: float = DISCLOSURE, support: int = SUPPORT) -> DataFrame:
    """Rows ``doc_id, key, terms``: words to hide in each of ``docs``, found beside the ``spans`` of ``holders``.

    A word that tells whom a text is about does so in every text, so it is hidden in those without an identifier too.
    Documents with the same text count once, so that copies don't make every word beside an identifier look telling.
    """
    beside = holders.select("key", F.explode("spans").alias("s"), "text")
    start = F.greatest(F.col("s.start") - CONTEXT, F.lit(0))
    before = F.regexp_replace(F.substring("text", start + 1, F.col("s.start") - start), r"^\S+", "")
    after = F.regexp_replace(F.substring("text", F.col("s.end") + 1, F.lit(CONTEXT)), r"\S+$", "")
    context = F.concat_ws(" ", before, after)
    beside = beside.select("key", F.concat_ws(":", "s.kind", "s.value").alias("entity"), F.explode(_terms(context)).alias("term")).distinct()
    joint = beside.groupBy("entity", "term").agg(F.countDistinct("key").alias("both")).where(F.col("both") >= support)
    joint = materialize(joint, "candidates")

    entities = joint.select("entity").distinct()
    counts = holders.select("key", F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["value"])).alias("e"))
    entities = counts.select("key", F.explode("e").alias("entity")).join(entities, "entity", "left_semi").groupBy("entity").agg(F.countDistinct("key").alias("n_entity"))
    entities = materialize(entities, "entities")
    total = F.lit(docs.agg(F.countDistinct("key")).first()[0])

    # A telling word stands in few texts.  Rough counts, of which every task passes on one row a word, leave out the common ones.
    most = F.col("both") * F.pow(total / F.col("n_entity"), 1 - disclosure)
    bounds = joint.join(entities, "entity").groupBy("term").agg(F.max(most).alias("most"))
    rough = _seen(docs, joint).select("key", F.explode("words").alias("term")).groupBy("term").agg(F.approx_count_distinct("key", ROUGH).alias("rough"))
    rare = materialize(rough.join(bounds, "term").where(F.col("rough") <= 2 * F.col("most")).select("term"), "rare-words")
    seen = materialize(_seen(docs, rare).distinct(), "seen")
    # Near copies have the same rare words, so each set of words is listed once, with the number of its texts.
    sets = materialize(seen.groupBy("words").agg(F.countDistinct("key").alias("texts")), "word-sets")
    listed_words = sets.select("words", "texts", F.explode("words").alias("term"))
    terms = listed_words.groupBy("term").agg(F.sum("texts").alias("n_term"))
    weighed = joint.join(terms, "term").join(entities, "entity")
    told = F.log(F.col("both") * total / (F.col("n_term") * F.col("n_entity")))
    telling = weighed.where((told > 0) & (told >= disclosure * F.log(total / F.col("n_entity")))).select("term").distinct()
    hidden = materialize(listed_words.join(telling, "term").groupBy("words").agg(F.array_sort(F.collect_set("term")).alias("terms")), "hidden-words")
    return seen.join(broadcast_if_small(hidden), "words").select("doc_id", "key", "terms")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", disclosure: float = DISCLOSURE) -> DataFrame:
    """Rows ``doc_id, spans, sanitized``, one per row of ``docs``.

    ``spans`` holds start, order, end (exclusive, in code points), kind and value of every finding, by start and then kind:
    ``email``, ``ip``, ``card``, ``phone`` and ``term`` for a telling word.  In ``sanitized`` each is replaced by its kind in brackets
    (of findings that overlap, the first one's), a number or word thus by something more general.  A null
    text counts as an empty one, with no findings.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("text"))
    # The patterns run twice, which costs less than to keep a second copy of every text.
    found = _with_identifiers(rows)
    holders = materialize(found.where(F.size("spans") > 0), "identifiers")
    terms = broadcast_if_small(materialize(revealing_terms(rows, holders, disclosure), "terms")).select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), "terms")
    joined = found.join(terms, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    names = _places(F.col("text"), TERM, len(KINDS), F.coalesce(pattern, F.lit("$")), F.col("terms").isNotNull())
    joined = _with_spans(joined, "more", [names])
    apart = F.filter("more", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    joined = computed(joined, spans=F.array_sort(F.concat("spans", apart)))
    return joined.select("doc_id", "spans", F.when(F.size("spans") == 0, F.col("text")).otherwise(_sanitized()).alias("sanitized"))


def _sanitized() -> Column:
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(a, s):
        gap = F.substring("text", a["at"] + 1, s["start"] - a["at"])
        grown = F.struct(s["end"].alias("at"), F.concat(a["out"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("out"))
        return F.when(s["start"] >= a["at"], grown).otherwise(a)

    return F.aggregate("spans", start, add, lambda a: F.concat(a["out"], F.substring("text", a["at"] + 1, F.length("text"))))


def listed(spans: Column) -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
