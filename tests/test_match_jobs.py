"""The match jobs over the sample text, against brute force over Python-analysed tokens."""

import os

import pyarrow.parquet as pq
import pytest

from quire import jobs
from quire.functions.analysis import analyze_text


@pytest.fixture(scope="module")
def corpus(medium_dir):
    table = pq.read_table(os.path.join(medium_dir, "doc_text.parquet"), columns=["id", "content"]).to_pylist()
    return {r["id"]: ([] if r["content"] is None else analyze_text(r["content"])) for r in table}


def starts(tokens, stems, prefix_last=False):
    k = len(stems)
    out = []
    for p in range(len(tokens) - k + 1):
        head = tokens[p:p + k - 1] == stems[:-1]
        last = tokens[p + k - 1].startswith(stems[-1]) if prefix_last else tokens[p + k - 1] == stems[-1]
        if head and last:
            out.append(p)
    return out


def test_match_term(spark, medium_dir, corpus):
    got = {r["id"]: (r["tf"], r["dl"]) for r in jobs.match_term(spark, medium_dir).collect()}
    want = {i: (t.count("the"), len(t)) for i, t in corpus.items() if "the" in t}
    assert got == want


def test_match_all_any_exclude(spark, medium_dir, corpus):
    def ids(df):
        return {r["id"] for r in df.collect()}

    stem = {w: analyze_text(w)[0] for w in ["the", "with", "mat", "lin", "and"]}
    has = {w: {i for i, t in corpus.items() if s in t} for w, s in stem.items()}
    assert ids(jobs.match_all(spark, medium_dir)) == has["the"] & has["with"]
    assert ids(jobs.match_any(spark, medium_dir)) == has["mat"] | has["lin"]
    assert ids(jobs.match_exclude(spark, medium_dir)) == has["the"] - has["and"]
    expected = (has["mat"] | has["lin"]) & (has["the"] - has["with"])
    assert ids(jobs.match_boolean(spark, medium_dir)) == expected


def test_match_phrase_and_prefix(spark, medium_dir, corpus):
    phrase = analyze_text("of the")
    got = {r["id"]: r["tf"] for r in jobs.match_phrase(spark, medium_dir).collect()}
    want = {i: len(starts(t, phrase)) for i, t in corpus.items() if starts(t, phrase)}
    assert got == want

    pre = analyze_text("mat")[0]
    got = {r["id"]: r["tf"] for r in jobs.match_prefix(spark, medium_dir).collect()}
    want = {i: sum(x.startswith(pre) for x in t) for i, t in corpus.items() if any(x.startswith(pre) for x in t)}
    assert got == want

    stems = analyze_text("the mat")
    got = {r["id"]: r["tf"] for r in jobs.match_phrase_prefix(spark, medium_dir).collect()}
    want = {i: len(starts(t, stems, True)) for i, t in corpus.items() if starts(t, stems, True)}
    assert got == want


def test_match_initial_and_near(spark, medium_dir, corpus):
    got = {r["id"] for r in jobs.match_initial(spark, medium_dir).collect()}
    assert got == {i for i, t in corpus.items() if t[:1] == ["the"]}

    def near(t, a, b, n):
        pa = [p for p, x in enumerate(t) if x == a]
        pb = [p for p, x in enumerate(t) if x == b]
        return any(abs(x - y) - 1 <= n for x in pa for y in pb)

    got = {r["id"] for r in jobs.match_near(spark, medium_dir).collect()}
    assert got == {i for i, t in corpus.items() if near(t, "the", "of", 2)}
