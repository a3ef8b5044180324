"""Text analysis shared by indexing and queries.

Steps, applied identically to stored text and to query words:

1. map 'Σ' to 'σ' and 'İ' to 'i' so that lower-casing works one code point at
   a time (Java's ``toLowerCase`` would give a final 'ς' and a dotted 'i̇');
2. lower-case;
3. drop combining marks (Unicode category Mn), so an accent written as a
   separate mark neither splits nor survives in its token;
4. remove the accent from Latin letters that carry exactly one accent
   ('é' -> 'e', 'ç' -> 'c'); letters with two accents, 'ß' and all non-Latin
   letters are kept;
5. split into tokens: maximal runs of letters, numbers and private-use
   characters; positions count tokens from 0;
6. Porter-stem tokens of 3 to 64 UTF-8 bytes.

Steps 1 to 5 are Spark SQL expressions.  Step 6 is an Arrow UDF that stems
each distinct token of a batch once and memoises stems per worker.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.porter import stem_word

# Characters whose Java lower-casing is not a one-to-one per-code-point map, and the final sigma, which folds like any other.
CASE_FROM = "Σςİ"
CASE_TO = "σσi"

TOKEN_PATTERN = r"[\p{L}\p{N}\p{Co}]+"
COMBINING_MARK = r"\p{Mn}"
MIN_STEM_BYTES = 3
MAX_STEM_BYTES = 64

_LATIN_RANGES = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))


def _build_fold_table() -> tuple[str, str]:
    """Latin letters with exactly one combining accent, and their base letters.

    Generated from the Unicode canonical decompositions: a code point in the
    Latin-1 Supplement, Latin Extended-A/B or Latin Extended Additional blocks
    whose decomposition is a Latin base letter followed by one combining mark.
    Only lower-case letters are needed because folding follows lower-casing.
    """
    src, dst = [], []
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if ch.lower() != ch:
                continue
            decomposed = unicodedata.normalize("NFD", ch)
            if len(decomposed) != 2:
                continue
            base, mark = decomposed
            if unicodedata.category(mark) != "Mn":
                continue
            if not unicodedata.name(base, "").startswith("LATIN"):
                continue
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _build_fold_table()
_FOLD_MAP = str.maketrans(FOLD_FROM, FOLD_TO)
_CASE_MAP = str.maketrans(CASE_FROM, CASE_TO)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def case_fold(text: Column | str) -> Column:
    """Per-code-point lower case with combining marks removed."""
    lowered = F.lower(F.translate(_col(text), CASE_FROM, CASE_TO))
    return F.regexp_replace(lowered, COMBINING_MARK, "")


def fold_accents(text: Column | str) -> Column:
    """Remove single accents from (lower-case) Latin letters."""
    return F.translate(_col(text), FOLD_FROM, FOLD_TO)


def folded_tokens(text: Column | str) -> Column:
    """Array of case-folded, accent-free tokens (steps 1 to 5); null stays null."""
    return F.regexp_extract_all(fold_accents(case_fold(text)), F.lit(TOKEN_PATTERN), 0)


def raw_tokens(text: Column | str) -> Column:
    """Array of case-folded tokens before accent removal (steps 1 to 3 and 5)."""
    return F.regexp_extract_all(case_fold(text), F.lit(TOKEN_PATTERN), 0)


@lru_cache(maxsize=1 << 20)
def stem_token(token: str) -> str:
    """Stem one folded token when it has 3 to 64 UTF-8 bytes."""
    n = len(token.encode("utf-8"))
    if n < MIN_STEM_BYTES or n > MAX_STEM_BYTES:
        return token
    return stem_word(token)


@F.pandas_udf(T.StringType())
def _stem_batch(tokens: pd.Series) -> pd.Series:
    """Arrow UDF: stem a column of folded tokens, each distinct value once per batch."""
    codes, uniques = pd.factorize(tokens, use_na_sentinel=True)
    stems = np.array([stem_token(u) for u in uniques] + [None], dtype=object)
    return pd.Series(stems[codes], index=tokens.index)


def stem(token: Column | str) -> Column:
    """Stemmed token column.

    The result is declared non-null (tokens are never null), so the optimizer
    infers no null filter from joins on it and never evaluates the Python
    function a second time below the projection.
    """
    return F.coalesce(_stem_batch(_col(token)), F.lit(""))


def analyze_text(text: str) -> list[str]:
    """Python form of the whole analysis, used for small literal inputs in tests."""
    lowered = text.translate(_CASE_MAP).lower()
    lowered = "".join(ch for ch in lowered if unicodedata.category(ch) != "Mn")
    folded = lowered.translate(_FOLD_MAP)
    import regex

    return [stem_token(t) for t in regex.findall(r"[\p{L}\p{N}\p{Co}]+", folded)]
