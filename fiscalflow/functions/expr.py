"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Missing values follow SQL semantics unless a function says
otherwise; the few places where a missing value must count as "large" spell
that out with ``isNull() | (x > k)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- parsing


def parse_number(c: str | Column, decimal: str = ",") -> Column:
    """Text to double; ``decimal`` is the decimal mark. Bad or blank text is null."""
    x = col(c)
    # The cast ignores blanks around a number; only text without anything else is told apart, as a failed cast is slow.
    number = F.replace(x, F.lit(","), F.lit(".")) if decimal == "," else x
    return F.when(F.trim(x) != "", number).try_cast("double")


def parse_int(c: str | Column) -> Column:
    """Text to int; bad text is null."""
    x = F.trim(col(c))
    return F.when(x == "", None).otherwise(x).try_cast("int")


def parse_long(c: str | Column) -> Column:
    x = F.trim(col(c))
    return F.when(x == "", None).otherwise(x).try_cast("bigint")


def parse_date(c: str | Column) -> Column:
    """Date from the first 10 characters, as YYYY-MM-DD or DD/MM/YYYY; else null."""
    head = F.substring(col(c), 1, 10)
    return F.coalesce(
        F.try_to_date(head, "yyyy-MM-dd"),
        F.try_to_date(head, "dd/MM/yyyy"),
    )


# ---------------------------------------------------------------- codes and periods


def code_prefix(c: str | Column, length: int) -> Column:
    """The first ``length`` characters of a hierarchical code."""
    return F.substring(col(c), 1, length)


def month_of_period(c: str | Column) -> Column:
    """Two-digit month held at characters 5-6 of a ``YYYYMM`` period string."""
    return F.substring(col(c), 5, 2)


def period_kind(month_from: str | Column, month_to: str | Column) -> Column:
    """1 for a monthly period, 2 for a half-year (01-06 or 07-12), else null."""
    a, b = col(month_from), col(month_to)
    return (
        F.when(a == b, F.lit(1))
        .when(((a == "01") & (b == "06")) | ((a == "07") & (b == "12")), F.lit(2))
        .otherwise(F.lit(None).cast("int"))
    )


def clean_identifier(c: str | Column) -> Column:
    """Keep Unicode letters, digits and spaces; collapse and trim spaces."""
    x = F.regexp_replace(col(c), r"[^\p{L}\p{N} ]", "")
    return F.trim(F.regexp_replace(x, " +", " "))


def years_between(start: str | Column, end: str | Column) -> Column:
    """Days between two dates divided by 365.25."""
    return F.datediff(col(end), col(start)) / F.lit(365.25)


def month_index(year: str | Column, month: str | Column) -> Column:
    """year * 12 + month, for month lags."""
    return col(year).cast("int") * 12 + col(month).cast("int")


# ---------------------------------------------------------------- predicates and recodes


def flag(predicate: Column) -> Column:
    """A never-null 0/1 indicator: a null predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def add_flags(df, flags: Mapping[str, Column]):
    """Add never-null 0/1 indicator columns."""
    return df.withColumns({name: flag(p) for name, p in flags.items()})


def recode(c: str | Column, mapping: Mapping, default=None, passthrough: bool = False) -> Column:
    """Map codes through ``mapping``; unmapped values pass through or take ``default``."""
    x = col(c)
    out = None
    for key, value in mapping.items():
        out = (F.when(x == key, F.lit(value)) if out is None else out.when(x == key, F.lit(value)))
    fallback = x if passthrough else F.lit(default)
    return fallback if out is None else out.otherwise(fallback)


def null_outside(c: str | Column, lo, hi) -> Column:
    """The value when it lies in [lo, hi], else null."""
    x = col(c)
    return F.when(x.between(F.lit(lo), F.lit(hi)), x)


def clamp(c: str | Column, lo=None, hi=None) -> Column:
    """Limit a value to [lo, hi]; null stays null."""
    x = col(c)
    out = x
    if hi is not None:
        out = F.when(x > F.lit(hi), F.lit(hi)).otherwise(out)
    if lo is not None:
        out = F.when(x < F.lit(lo), F.lit(lo)).otherwise(out)
    return F.when(x.isNull(), x).otherwise(out)


def band(c: str | Column, edges: Sequence[float]) -> Column:
    """Right-closed bands with a separate band 0 for exactly 0.

    Values in (0, e1] get band 1, (e1, e2] band 2, ..., above the last edge
    band len(edges) + 1. Null stays null.
    """
    x = col(c)
    out = F.when(x.isNull(), F.lit(None).cast("int")).when(x == 0, F.lit(0))
    for i, e in enumerate(edges, start=1):
        out = out.when(x <= F.lit(e), F.lit(i))
    return out.otherwise(F.lit(len(edges) + 1))


# ---------------------------------------------------------------- arithmetic


def safe_ratio(num: str | Column, den: str | Column, when: Column | None = None) -> Column:
    """num / den when den > 0 (and ``when`` holds), else null."""
    cond = col(den) > 0
    if when is not None:
        cond = cond & when
    return F.when(cond, F.try_divide(col(num), col(den)))


def nonzero_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den when den is not 0, else null."""
    return F.when(col(den) != 0, F.try_divide(col(num), col(den)))


def row_sum(cols: Iterable[str | Column], skip_null: bool = False) -> Column:
    """Row-wise sum. Strict mode propagates null; ``skip_null`` treats null as 0."""
    terms = [col(c) for c in cols]
    if skip_null:
        terms = [F.coalesce(t, F.lit(0.0)) for t in terms]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def positive_part(c: str | Column) -> Column:
    """max(x, 0); null stays null."""
    x = col(c)
    return F.when(x.isNull(), x).when(x > 0, x).otherwise(F.lit(0.0))


def negative_part(c: str | Column) -> Column:
    """max(-x, 0); null stays null."""
    x = col(c)
    return F.when(x.isNull(), x).when(x < 0, -x).otherwise(F.lit(0.0))


def log1p_pos(c: str | Column) -> Column:
    """ln(1 + max(x, 0)); null stays null."""
    return F.log1p(positive_part(c))


def missing_or_above(c: str | Column, k) -> Column:
    """True when the value is null or above ``k``: a missing value counts as large."""
    x = col(c)
    return x.isNull() | (x > F.lit(k))
