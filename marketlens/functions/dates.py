"""Parsing of raw order-date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.columns import col, trim_to_null

# Accepted order_date text formats, tried in this order (date-only forms mean midnight), each
# with the text shape that selects it.
ORDER_DATE_FORMATS = (
    ("yyyy-MM-dd HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
    ("yyyy-MM-dd'T'HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"),
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("MM/dd/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
)


def parse_order_date(c: str | Column) -> Column:
    """Timestamp of order-date text (trimmed first) in any accepted format; NULL otherwise."""
    return parse_trimmed_order_date(trim_to_null(col(c)))


def parse_trimmed_order_date(text: str | Column) -> Column:
    """Timestamp of already-trimmed order-date text in any accepted format; NULL otherwise.

    Each format is only attempted on text of its shape, so the common case parses once and
    unparsable text costs a pattern test instead of a failed parse per format. Pass a column
    reference, so the text expression is not repeated in every branch.
    """
    text = col(text)
    parsed = None
    for fmt, shape in ORDER_DATE_FORMATS:
        attempt = F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(fmt)))
        parsed = attempt if parsed is None else F.coalesce(parsed, attempt)
    return parsed


def clean_date_column(df, column: str, drop_invalid: bool = True, keep_nulls: bool = False,
                      header: str | None = None):
    """Parse a text date column in place.

    Repeated header text (the column's own name, or ``header``) is always dropped; empty and
    NULL values are dropped unless ``keep_nulls``; unparsable text is dropped when
    ``drop_invalid``, else kept with a NULL date.
    """
    text = trim_to_null(col(column))
    out = df.where(F.coalesce(text != F.lit(header or column), F.lit(True)))
    if not keep_nulls:
        out = out.where(text.isNotNull())
    out = out.withColumn("_was_empty", text.isNull()).withColumn(column, parse_trimmed_order_date(text))
    if drop_invalid:
        out = out.where(F.col(column).isNotNull() | F.col("_was_empty"))
    return out.drop("_was_empty")


def clean_date_columns(df, columns, **options):
    """clean_date_column over each listed column that exists."""
    for c in columns:
        if c in df.columns:
            df = clean_date_column(df, c, **options)
    return df


def date_between(df, column: str, start=None, end=None):
    """Rows whose date is within the optional bounds, both inclusive."""
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end))
    return df
