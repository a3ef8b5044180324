"""Text and name helpers applied to extracted PDF text and archive paths.

All of them are built from Spark SQL functions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 29 characters Python's str.split() treats as white space: TAB, LF, VT,
# FF, CR, U+001C-U+001F, SPACE, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_RUN = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

DEFAULT_MAX_PAGES = 10
DEFAULT_MAX_CHARS = 10_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_pages(pages: Column | str, max_pages: int = DEFAULT_MAX_PAGES) -> Column:
    """Join the first ``max_pages`` pages with no separator (null list stays null)."""
    return F.array_join(F.slice(_col(pages), 1, max_pages), "")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of white space to one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(text), WHITESPACE_RUN, " "))


def truncate_text(text: Column | str, max_chars: int = DEFAULT_MAX_CHARS) -> Column:
    """Keep the first ``max_chars`` code points."""
    return F.substring(_col(text), 1, max_chars)


def extracted_text(pages: Column | str, max_pages: int = DEFAULT_MAX_PAGES,
                   max_chars: int = DEFAULT_MAX_CHARS) -> Column:
    """The stored form of a PDF's text: join, normalise white space, truncate."""
    return truncate_text(normalize_whitespace(concat_pages(pages, max_pages)), max_chars)


def decode_filename(name: Column | str) -> Column:
    """Percent-decode once: '+' and malformed escapes stay, bad UTF-8 gives U+FFFD."""
    escaped = F.regexp_replace(_col(name), r"%(?![0-9A-Fa-f]{2})", "%25")
    escaped = F.regexp_replace(escaped, r"\+", "%2B")
    return F.try_url_decode(escaped)


def archive_basename(path: Column | str) -> Column:
    """Text after the last '/', or the whole path when it has none."""
    return F.substring_index(_col(path), "/", -1)


def relative_path(path: Column | str, root: str) -> Column:
    """Path relative to ``root`` by components, with '..' where it lies outside.

    Drops the longest common run of leading components, then adds one '..'
    per remaining root component, then the rest of the path.
    """
    root = root.rstrip("/") or "/"
    root_parts = F.split(F.lit(root), "/") if root != "/" else F.array(F.lit(""))
    parts = F.split(_col(path), "/")
    n = F.least(F.size(parts), F.size(root_parts))
    mismatch = F.array_position(
        F.transform(F.sequence(F.lit(1), n), lambda i: F.element_at(parts, i) != F.element_at(root_parts, i)),
        True,
    )
    common = F.when(n <= 0, F.lit(0)).when(mismatch == 0, n).otherwise(mismatch - 1)
    ups = F.array_repeat(F.lit(".."), (F.size(root_parts) - common).cast("int"))
    rest = F.slice(parts, (common + 1).cast("int"), (F.size(parts) - common).cast("int"))
    joined = F.array_join(F.concat(ups, rest), "/")
    return F.when(joined == "", F.lit(".")).otherwise(joined)


_SURROGATES = re.compile("[\ud800-\udfff]")
_SURROGATE_BYTES = re.compile(rb"\xed[\xa0-\xbf][\x80-\xbf]")


@F.pandas_udf(T.StringType())
def _clean_invalid_utf8(raw: pd.Series) -> pd.Series:
    def fix(b):
        if b is None:
            return None
        if not isinstance(b, (bytes, bytearray, memoryview)):
            return _SURROGATES.sub("?", str(b))
        # A surrogate is three bytes and becomes one question mark, as does any other invalid byte.
        return _SURROGATES.sub("?", _SURROGATE_BYTES.sub(b"?", bytes(b)).decode("utf-8", "surrogateescape"))

    return raw.map(fix)


def clean_encoding(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: ``column`` with every surrogate code point replaced by '?'.

    Spark strings are UTF-8, where a surrogate can only appear as an invalid
    byte sequence.  Valid rows (all of them, normally) are passed through in
    the JVM; only rows that fail ``is_valid_utf8`` visit a small Arrow UDF that
    decodes with surrogates allowed and replaces them.  Null stays null.
    """
    valid = F.is_valid_utf8(F.col(column))
    good = df.where(valid | F.col(column).isNull()).withColumn(out, F.col(column))
    bad = df.where(~valid).withColumn(out, _clean_invalid_utf8(F.col(column).cast("binary")))
    return good.unionByName(bad)


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing white space (the same character set as above)."""
    return F.regexp_replace(_col(text), "^" + WHITESPACE_RUN + "|" + WHITESPACE_RUN + "$", "")
