"""Column functions for extracted text and names, checked against plain Python."""

import posixpath
from urllib.parse import unquote

from quire.functions import text as txt

# Made-up strings exercising every kind of white space, escapes and paths.
WHITESPACE_CASES = [
    "  a\tb\n\nc  ",
    "x y z　w",
    "\x1c\x1d\x1e\x1fq",
    "",
    "   ",
    "no-space",
    "é \U0001F600  end\f",
]


def test_normalize_whitespace_matches_python_split(spark):
    df = spark.createDataFrame([(s,) for s in WHITESPACE_CASES] + [(None,)], "s string")
    got = [r[0] for r in df.select(txt.normalize_whitespace("s")).collect()]
    assert got == [" ".join(s.split()) for s in WHITESPACE_CASES] + [None]


def test_truncate_counts_code_points(spark):
    rows = ["\U0001F600" * 5 + "abc", "short", "", "é" * 12]
    df = spark.createDataFrame([(s,) for s in rows], "s string")
    got = [r[0] for r in df.select(txt.truncate_text("s", 6)).collect()]
    assert got == [s[:6] for s in rows]


def test_concat_pages_without_separator(spark):
    pages = [["ab", "cd"], [], None, [str(i) for i in range(12)], ["", "x", ""]]
    df = spark.createDataFrame([(p,) for p in pages], "p array<string>")
    got = [r[0] for r in df.select(txt.concat_pages("p", 10)).collect()]
    assert got == [None if p is None else "".join(p[:10]) for p in pages]


def test_decode_filename_once_like_unquote(spark):
    names = ["a%20b.pdf", "a+b.pdf", "%ZZ.pdf", "trail%", "dir%2Fx.pdf", "double%252F.pdf", "caf%C3%A9.pdf", "plain.pdf"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(txt.decode_filename("n")).collect()]
    assert got == [unquote(n) for n in names]


def test_relative_path_like_relpath(spark):
    root = "/srv/store/papers"
    paths = [
        "/srv/store/papers/v000/012/001234.zip",
        "/srv/store/papers/bulk/all-in-one.zip",
        "/srv/store/other/x.zip",
        "/elsewhere.zip",
        "/srv/store/papers/_staging/.cache/y.ZIP",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.select(txt.relative_path("p", root)).collect()]
    assert got == [posixpath.relpath(p, root) for p in paths]


def test_archive_basename(spark):
    paths = ["v000/012/001234.zip", "bulk/all-in-one.ZIP", "top.zip", "a/b/"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.select(txt.archive_basename("p")).collect()]
    assert got == [p.rsplit("/", 1)[-1] for p in paths]


def test_clean_encoding_keeps_valid_text_and_nulls(spark):
    rows = [("a", "plain"), ("b", None), ("c", "café \U0001F600")]
    df = spark.createDataFrame(rows, "k string, s string")
    got = {r["k"]: r["out"] for r in txt.clean_encoding(df, "s", "out").collect()}
    assert got == {"a": "plain", "b": None, "c": "café \U0001F600"}
