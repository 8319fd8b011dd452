"""Page filters as one composable spec: a date preset, facets, numeric ranges and a literal,
case-insensitive text search, joined by AND. Every condition is a plain Column predicate, so
comparisons of raw columns with literals reach the Parquet scan."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Date presets in days back from the reporting date. "this_year" starts on 1 January of the year that
# the reporting date ends; "all_time" has no start.
DATE_PRESETS = {"today": 0, "yesterday": 1, "last_7_days": 7, "last_30_days": 30, "last_90_days": 90,
                "last_180_days": 180, "last_365_days": 365, "this_year": None, "all_time": None}


@dataclass(frozen=True)
class FilterSpec:
    """Which columns a page filters on."""
    date_col: str | None = None
    facet_cols: tuple[str, ...] = ()
    array_facet_cols: tuple[str, ...] = ()
    range_cols: tuple[str, ...] = ()
    search_cols: tuple[str, ...] = ()


@dataclass
class Selection:
    """What a user picked: a date preset, facet values, [low, high] ranges and search text."""
    preset: str | None = None
    facets: dict[str, tuple] = field(default_factory=dict)
    ranges: dict[str, tuple] = field(default_factory=dict)
    search: str | None = None
    regex: bool = False


# The page filters: date column, facet columns, list-valued facets, ranges, search columns.
PRESETS = {
    "customers": FilterSpec("registration_date", ("severity",), ("issues",), (), ("name", "email", "customer_id")),
    "products": FilterSpec("created_date", ("severity",), ("issues",), (), ("name", "sku", "category", "product_id")),
    "orders": FilterSpec("order_ts", ("status", "payment_status"), (), (), ("order_id", "customer_name", "customer_id")),
    "inventory": FilterSpec(None, ("status", "warehouse_id", "category"), (), (), ("product_id",)),
    "movements": FilterSpec(None, ("warehouse_id",), (), (), ("product_id", "reference")),
    "vendors": FilterSpec(None, ("status", "category", "country"), (), ("rating",), ("vendor_name", "vendor_id")),
    "campaigns": FilterSpec("start_date", ("status", "channel"), (), (), ("campaign_name", "campaign_id")),
    "payments": FilterSpec("payment_date", ("status", "payment_method"), (), (), ("transaction_id", "order_id")),
    "shipping": FilterSpec("shipped_date", ("carrier", "status"), (), (), ("shipment_id", "order_id", "tracking_number")),
    "returns": FilterSpec("return_date", ("status", "reason"), (), (), ("return_id", "order_id")),
    "fraud": FilterSpec("payment_date", ("band", "risk_status"), (), (), ("order_id", "customer_id")),
    "loyalty": FilterSpec(None, ("tier",), (), (), ("member_id", "name")),
    "geography": FilterSpec(None, ("performance",), (), ("growth",), ("state",)),
    "seasonality": FilterSpec(None, ("year", "quarter"), (), (), ()),
    "alerts": FilterSpec(None, ("severity", "rule", "status"), (), (), ()),
}

# Vendor rating presets: label -> inclusive-low, exclusive-high bounds.
RATING_PRESETS = {"4.9+": (4.9, None), "4+": (4.0, None), "3+": (3.0, None), "below 3": (None, 3.0)}


def since(col: str, preset: str | None, as_of: datetime) -> Column | None:
    """col ≥ the preset's start (no upper bound); None for all time."""
    if preset is None:
        return None
    if preset == "this_year":
        return F.col(col) >= F.lit(datetime((as_of - timedelta(microseconds=1)).year, 1, 1))
    days = DATE_PRESETS[preset]
    return None if days is None else F.col(col) >= F.lit(as_of - timedelta(days=days))


def facet(col: str, values) -> Column | None:
    """IN list; an empty selection means no filter."""
    return F.col(col).isin(*values) if values else None


def search(cols, text: str | None, regex: bool = False) -> Column | None:
    """Case-insensitive match of ``text`` in any of ``cols`` (literal unless ``regex``); NULL never matches."""
    if not text:
        return None
    hit = None
    for c in cols:
        value = F.lower(F.col(c).cast("string"))
        m = value.rlike(text.lower()) if regex else value.contains(text.lower())
        m = F.coalesce(m, F.lit(False))
        hit = m if hit is None else hit | m
    return hit


def apply_filters(df: DataFrame, spec: FilterSpec, pick: Selection, as_of: datetime) -> DataFrame:
    """All chosen conditions joined by AND; unset conditions do not filter."""
    conds = []
    if spec.date_col and pick.preset:
        conds.append(since(spec.date_col, pick.preset, as_of))
    for c, values in pick.facets.items():
        if c in spec.array_facet_cols and values:
            conds.append(F.arrays_overlap(F.col(c), F.array(*[F.lit(v) for v in values])))
        elif c in spec.facet_cols:
            conds.append(facet(c, values))
    for c, (low, high) in pick.ranges.items():
        if c in spec.range_cols:
            if low is not None:
                conds.append(F.col(c) >= low)
            if high is not None:
                conds.append(F.col(c) < high)
    conds.append(search(spec.search_cols, pick.search, pick.regex))
    for cond in conds:
        if cond is not None:
            df = df.where(cond)
    return df
