"""Full-text predicates and BM25, checked against a brute-force model over analysed tokens."""

import math
import random

import pytest

from quire.functions.analysis import analyze_text
from quire.operators.matching import SearchIndex, evaluate, prepare_queries, query_frame, starts_in_groups

# A made-up corpus: repeats, punctuation, accents, an empty and a null text.
CORPUS = [
    (1, "The dog runs. The cat sleeps."),
    (2, "A running dog and a running cat"),
    (3, "Dogs chase cats; cats chase mice."),
    (4, "the quick brown fox"),
    (5, "Café au lait with a dog"),
    (6, ""),
    (7, None),
    (8, "cat cat cat dog"),
    (9, "mice and men, the end"),
    (10, "The dog runs. The cat sleeps."),
]
TOKENS = {i: ([] if t is None else analyze_text(t)) for i, t in CORPUS}


@pytest.fixture(scope="module")
def index(spark):
    df = spark.createDataFrame(CORPUS, "id bigint, content string")
    return SearchIndex.from_text(df, materialize=False)


def run(spark, index, q):
    return {r["id"]: r["score"] for r in evaluate(query_frame(spark, q), index).collect()}


def has(term):
    return {i for i, t in TOKENS.items() if analyze_text(term)[0] in t}


def phrase_ids(words):
    stems = analyze_text(words)
    out = set()
    for i, t in TOKENS.items():
        if any(t[p:p + len(stems)] == stems for p in range(len(t))):
            out.add(i)
    return out


def test_term(spark, index):
    assert set(run(spark, index, "dog")) == has("dog")


def test_and_or_not(spark, index):
    assert set(run(spark, index, "dog cat")) == has("dog") & has("cat")
    assert set(run(spark, index, "dog AND cat")) == has("dog") & has("cat")
    assert set(run(spark, index, "dog OR mice")) == has("dog") | has("mice")
    assert set(run(spark, index, "cat NOT dog")) == has("cat") - has("dog")
    # Implicit AND binds tighter than NOT, NOT tighter than AND, AND tighter than OR.
    expected = (has("dog") | has("fox")) & (has("the") - has("cat"))
    assert set(run(spark, index, "(dog OR fox) AND the NOT cat")) == expected


def test_phrase_and_initial(spark, index):
    assert set(run(spark, index, '"running dog"')) == phrase_ids("running dog")
    assert set(run(spark, index, '"the cat"')) == phrase_ids("the cat")
    initial = {i for i, t in TOKENS.items() if t[:1] == ["the"]}
    assert set(run(spark, index, "^the")) == initial


def test_prefix(spark, index):
    stem = analyze_text("ca")[0]
    expected = {i for i, t in TOKENS.items() if any(x.startswith(stem) for x in t)}
    assert set(run(spark, index, "ca*")) == expected


def test_near(spark, index):
    def near(a, b, n):
        out = set()
        for i, t in TOKENS.items():
            pa = [p for p, x in enumerate(t) if x == a]
            pb = [p for p, x in enumerate(t) if x == b]
            if any(abs(x - y) - 1 <= n for x in pa for y in pb):
                out.add(i)
        return out

    assert set(run(spark, index, "NEAR(dog cat, 0)")) == near("dog", "cat", 0)
    assert set(run(spark, index, "NEAR(dog cat, 2)")) == near("dog", "cat", 2)


def test_bm25_single_term(spark, index):
    n_docs = len(CORPUS)
    avgdl = sum(len(t) for t in TOKENS.values()) / n_docs
    matching = has("cat")
    idf = math.log((n_docs - len(matching) + 0.5) / (len(matching) + 0.5))
    idf = idf if idf > 0 else 1e-6
    got = run(spark, index, "cat")
    for i in matching:
        tf = TOKENS[i].count("cat")
        dl = len(TOKENS[i])
        expected = -idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))
        assert got[i] == pytest.approx(expected, rel=1e-9)


def test_not_branch_adds_no_score(spark, index):
    plain = run(spark, index, "cat")
    with_not = run(spark, index, "cat NOT mice")
    for i, s in with_not.items():
        assert s == pytest.approx(plain[i], rel=1e-12)


def test_malformed_queries_match_nothing(spark, index):
    for q in ['"unclosed', "dog AND", "OR cat", "   "]:
        assert run(spark, index, q) == {}


def near_brute(tokens, phrases, n):
    """Per phrase, its starts that belong to some group (one start of every phrase, all in reach of the earliest)."""
    import itertools

    starts = [[p for p in range(len(tokens)) if tokens[p:p + len(ph)] == ph] for ph in phrases]
    counted = [set() for _ in phrases]
    for combo in itertools.product(*starts):
        first = min(range(len(phrases)), key=lambda j: (combo[j], j))
        if all(combo[j] - combo[first] - len(phrases[first]) <= n for j in range(len(phrases))):
            for j, p in enumerate(combo):
                counted[j].add(p)
    return [len(c) for c in counted]


NEAR_CORPUS = [
    (1, "a b x x c a x b c"),
    (2, "c x x x x x a b"),
    (3, "a a b b c c"),
    (4, "b c a"),
    (5, "a x x x x b x x x x c"),
    (6, "a b c a b c a b c"),
    (7, "x y z"),
]


def test_near_three_phrases_and_counts(spark):
    df = spark.createDataFrame(NEAR_CORPUS, "id bigint, content string")
    index = SearchIndex.from_text(df, materialize=False)
    toks = {i: analyze_text(t) for i, t in NEAR_CORPUS}
    n_docs = len(NEAR_CORPUS)
    avgdl = sum(len(t) for t in toks.values()) / n_docs
    for query, phrases, dist in [
        ("NEAR(a b c, 2)", [["a"], ["b"], ["c"]], 2),
        ('NEAR("a b" c, 1)', [["a", "b"], ["c"]], 1),
        ("NEAR(a c, 0)", [["a"], ["c"]], 0),
    ]:
        got = run(spark, index, query)
        want = {}
        dfreq = [sum(1 for t in toks.values() if any(t[p:p + len(ph)] == ph for p in range(len(t)))) for ph in phrases]
        for i, t in toks.items():
            tfs = near_brute(t, phrases, dist)
            if all(tfs):
                score = 0.0
                for tf, nd in zip(tfs, dfreq):
                    idf = math.log((n_docs - nd + 0.5) / (nd + 0.5))
                    idf = idf if idf > 0 else 1e-6
                    score -= idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(t) / avgdl))
                want[i] = score
        assert set(got) == set(want), query
        for i in want:
            assert got[i] == pytest.approx(want[i], rel=1e-9), (query, i)


def test_near_groups_equal_brute_force():
    rng = random.Random(5)
    for _ in range(400):
        tokens = rng.choices("abcdx", k=rng.randint(0, 25))
        phrases = [[p] for p in rng.sample("abcd", rng.randint(1, 4))]
        starts = [[i for i, t in enumerate(tokens) if [t] == p] for p in phrases]
        distance = rng.randint(0, 5)
        got = [len(s) for s in starts_in_groups(starts, [1] * len(phrases), distance)]
        assert got == near_brute(tokens, phrases, distance), (tokens, phrases, distance)


def test_a_word_is_matched_once_for_all_queries(spark, index):
    few = prepare_queries(query_frame(spark, "dog", "cat"), index)
    many = prepare_queries(query_frame(spark, "dog", "Dog OR cat", "cat NOT dog", "dog CAT", "cat AND (dog OR cat)"), index)
    assert many.matches.count() == few.matches.count() == len(has("dog")) + len(has("cat"))
