"""Column expressions and small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The whitespace that separates words and is stripped from lines: [\x20\x09-\x0D].
SPACE = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept.

    ``lower`` is much faster than ``translate`` and equal to it on pure ASCII.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_words(text: Column, separators: str = SPACE_RUN) -> Column:
    """The non-empty pieces of ``text`` between runs of ``separators``; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def text_key(text: str) -> Column:
    """Tells apart rows that repeat an ID with another text; null has a key of its own."""
    return F.xxhash64(F.col(text).isNull(), F.col(text))


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by the hash of ``key``: the same ones on every run."""
    total = df.count()
    if total <= rows:
        return df
    share = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000))
    return df.filter(share < int(1_000_000 * rows / total))


def packed(df: DataFrame) -> Column:
    """The whole row as one column, so that added columns cannot clash with its own."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")


def join_rows(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join in which a null key meets a null key."""
    other = {c: f"right_{c}" for c in on}
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(o)) for c, o in other.items()])
    joined = left.join(right.withColumnsRenamed(other), same, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*other.values())
