"""String expressions: labels, flags, SET text to arrays, name normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode-aware white space at either end of a string (tabs and no-break
# spaces included); Spark's trim only removes the ASCII space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def concat_label(a: Column | str, sep: str, b: Column | str) -> Column:
    """``a || sep || b``; NULL when either part is NULL (unlike concat_ws)."""
    return F.concat(_col(a), F.lit(sep), _col(b))


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First and last name joined by one space."""
    return concat_label(first, " ", last)


def flag_label(flag: Column | str, yes: str, no: str) -> Column:
    """Label an integer flag: ``yes`` when non-zero, ``no`` when zero or NULL."""
    c = _col(flag)
    return F.when(c.isNotNull() & (c != 0), F.lit(yes)).otherwise(F.lit(no))


def strip_space(c: Column | str) -> Column:
    """Remove Unicode white space from both ends of a string."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def missing_to_empty_array(c: Column | str, present: Column) -> Column:
    """``present`` unless the text is NULL, '' or exactly 'NULL', which give ``[]``."""
    c = _col(c)
    empty = F.array().cast("array<string>")
    return F.when(c.isNull() | c.isin("", "NULL"), empty).otherwise(present)


def set_to_array(c: Column | str) -> Column:
    """Turn SET text such as ``'Trailers, Deleted Scenes'`` into an array of items.

    Items are split on ',' and stripped; order, repeats and empty items are
    kept. NULL, '' and the text 'NULL' give an empty array, never NULL.
    """
    c = _col(c)
    return missing_to_empty_array(c, F.transform(F.split(c, ",", -1), strip_space))


def _nfkc_fold(s: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        v = unicodedata.normalize("NFKC", v).casefold()
        return " ".join(v.split())

    return s.map(one)


# Vectorised (Arrow-batched) helper: Spark has no built-in NFKC normalisation
# or full case folding, so this one small per-value function runs in Python.
_normalize_udf = F.pandas_udf(_nfkc_fold, T.StringType())


_fold_width_udf = F.pandas_udf(
    lambda s: s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v).lower()), T.StringType()
)


def fold_width(c: Column | str) -> Column:
    """NFKC, then lower case; accents and spacing kept."""
    return _fold_width_udf(_col(c))


def normalize_name(c: Column | str) -> Column:
    """NFKC, full case folding, trimmed, inner white space collapsed; accents kept."""
    return _normalize_udf(_col(c))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
