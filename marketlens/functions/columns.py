"""Shared Column expressions: safe ratios, ordered bands, trimming, calendar helpers, top-k.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# White-space characters stripped from both ends of text: space, tab, newline, vertical tab,
# form feed and carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_to_null(c: str | Column) -> Column:
    """Strip leading and trailing white space; an empty result becomes NULL."""
    return F.nullif(F.trim(col(c), F.lit(WHITESPACE)), F.lit(""))


def strip_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space, keeping empty strings."""
    return F.trim(col(c), F.lit(WHITESPACE))


def pct(num: str | Column, den: str | Column, zero: float | None = 0.0) -> Column:
    """100 × num ÷ den as double; ``zero`` when den is 0 or NULL (NULL if ``zero`` is None)."""
    value = F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double"))
    return value if zero is None else F.coalesce(value, F.lit(zero))


def ratio(num: str | Column, den: str | Column, zero: float | None = None) -> Column:
    """num ÷ den as double; ``zero`` (default NULL) when den is 0 or NULL."""
    value = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return value if zero is None else F.coalesce(value, F.lit(zero))


def first_match(cases: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Ordered CASE WHEN: the value of the first true condition, else ``default``."""
    expr = None
    for cond, value in cases:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(default) if expr is not None else default


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false); 0 on empty input."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def month_start(c: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def week_start(c: str | Column) -> Column:
    """Monday of the ISO week, as a date."""
    return F.trunc(F.to_date(col(c)), "week")


def floor_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days (floor of elapsed time) from ``start`` to ``end`` timestamps, as int."""
    micros = F.unix_micros(col(end).cast("timestamp")) - F.unix_micros(col(start).cast("timestamp"))
    return F.floor(micros / F.lit(86_400_000_000.0)).cast("int")


def floor_units_between(start: str | Column, end: str | Column, unit_seconds: int) -> Column:
    """Whole ``unit_seconds`` units (floor) from ``start`` to ``end``, as bigint."""
    micros = F.unix_micros(col(end).cast("timestamp")) - F.unix_micros(col(start).cast("timestamp"))
    return F.floor(micros / F.lit(unit_seconds * 1_000_000.0)).cast("bigint")


def top_k(df: DataFrame, order: Iterable[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (an explicit, total order), numbered 1..k.

    Planned as a distributed take-ordered (each partition keeps its own k best), so only
    k rows per partition ever reach the final task.
    """
    order = list(order)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def non_null_cells(columns: Iterable[str]) -> Column:
    """Number of non-null cells among ``columns`` in one row."""
    total = F.lit(0)
    for c in columns:
        total = total + F.when(F.col(c).isNotNull(), 1).otherwise(0)
    return total


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with distinct columns into a single row (no join needed)."""
    names: list[str] = []
    merged = None
    for f in frames:
        names += [c for c in f.columns if c not in names]
        merged = f if merged is None else merged.unionByName(f, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in names])
