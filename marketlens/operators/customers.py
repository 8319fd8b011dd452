"""Customer data quality, duplicate detection, merging, segmentation, RFM and address audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import combine_rows, count_if, first_match, floor_days_between, pct
from marketlens.functions.quantiles import approx_quantiles, bin_by_edges, exact_quantiles
from marketlens.functions.ranking import global_rank

QUINTILES = (0.2, 0.4, 0.6, 0.8)

# Two-letter codes of the 50 US states plus DC, accepted as valid address states.
US_STATE_CODES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA", "KS",
    "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ", "NM", "NY",
    "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV",
    "WI", "WY", "DC",
)

# Country spellings that count as domestic.
DOMESTIC_COUNTRIES = ("USA", "United States")


def _digits(c: str) -> F.Column:
    return F.length(F.regexp_replace(F.col(c), "[^0-9]", ""))


def quality_audit(customers: DataFrame) -> DataFrame:
    """Customers with contact-data issues, each issue named in a fixed order, with severity.

    Issues: Missing Email, Invalid Email Format (no '@' or no '.'), Missing Phone, Invalid
    Phone Format (under 10 digits), Missing Address. Severity: critical for a missing email,
    high for a bad email or missing phone, else medium. Clean customers are left out.
    """
    email, phone, address = F.col("email"), F.col("phone"), F.col("address")
    bad_email = email.isNotNull() & (~email.contains("@") | ~email.contains("."))
    issues = F.array_compact(F.array(
        F.when(email.isNull(), F.lit("Missing Email")),
        F.when(bad_email, F.lit("Invalid Email Format")),
        F.when(phone.isNull(), F.lit("Missing Phone")),
        F.when(phone.isNotNull() & (_digits("phone") < 10), F.lit("Invalid Phone Format")),
        F.when(address.isNull(), F.lit("Missing Address")),
    ))
    severity = first_match([
        (email.isNull(), "critical"),
        (bad_email | phone.isNull(), "high"),
    ], "medium")
    return (customers.select("customer_id", "name", "email", issues.alias("issues"), severity.alias("severity"))
            .withColumn("issue_count", F.size("issues"))
            .where(F.col("issue_count") > 0)
            .select("customer_id", "name", "email", "issues", "issue_count", "severity"))


def _numbered(groups: DataFrame, prefix: str, order_cols: list) -> DataFrame:
    ranked = global_rank(groups, order_cols, "_seq")
    return ranked.withColumn("group_id", F.concat(F.lit(prefix), F.format_string("%03d", F.col("_seq"))))


def duplicate_groups(customers: DataFrame) -> DataFrame:
    """Groups of customers sharing an email (confidence 100), then groups sharing an exact
    name that is not already an email group's representative name (confidence 85).

    The lowest customer_id represents its group. Groups are numbered DUP-001.., email groups
    first, each kind by size descending then key ascending. Grouping is a hash aggregate with
    partial aggregation, so one very large group costs no more than many small ones.
    """
    by_email = (customers.where(F.col("email").isNotNull()).groupBy("email")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.min("customer_id").alias("representative_id"),
                     F.min_by("name", "customer_id").alias("customer_name"))
                .where(F.col("records") > 1))
    taken = by_email.select(F.col("customer_name").alias("name")).where(F.col("name").isNotNull()).distinct()
    by_name = (customers.where(F.col("name").isNotNull()).groupBy("name")
               .agg(F.count(F.lit(1)).alias("records"),
                    F.min("customer_id").alias("representative_id"),
                    F.min_by("email", "customer_id").alias("email"))
               .where(F.col("records") > 1)
               .join(taken, "name", "left_anti")
               .withColumnRenamed("name", "customer_name"))
    groups = (by_email.select(F.lit(0).alias("_kind"), F.col("email").alias("_key"), "records",
                              "customer_name", "email", "representative_id")
              .unionByName(by_name.select(F.lit(1).alias("_kind"), F.col("customer_name").alias("_key"),
                                          "records", "customer_name", "email", "representative_id")))
    numbered = _numbered(groups, "DUP-", [F.col("_kind"), F.col("records").desc(), F.col("_key")])
    return numbered.select(
        "group_id",
        F.when(F.col("_kind") == 0, "Email Match").otherwise("Exact Name Match").alias("match_type"),
        F.when(F.col("_kind") == 0, 100).otherwise(85).alias("confidence"),
        "records", "customer_name", "email", "representative_id")


def quality_kpis(customers: DataFrame) -> DataFrame:
    """Clean share, email problems and duplicate-group totals in one row."""
    audit = quality_audit(customers)
    base = customers.agg(F.count(F.lit(1)).alias("customers"))
    flagged = audit.agg(
        F.count(F.lit(1)).alias("flagged"),
        count_if(F.array_contains("issues", "Missing Email") | F.array_contains("issues", "Invalid Email Format"))
        .alias("email_issues"))
    dups = duplicate_groups(customers).agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("duplicate_records"))
    one = combine_rows(base, flagged, dups)
    return one.select(
        "customers", (F.col("customers") - F.col("flagged")).alias("clean_customers"),
        pct(F.col("customers") - F.col("flagged"), "customers").alias("quality_score"),
        "email_issues", "duplicate_groups", "duplicate_records")


def merge_duplicates(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Map every row to the lowest ``id_col`` sharing its exact ``key`` (NULL keys map to
    themselves), with the group size.

    The key groups are aggregated first (partial aggregation), then joined back on the key,
    so a single huge group is split by adaptive skew-join handling rather than gathered into
    one window partition.
    """
    heads = (df.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.min(id_col).alias("canonical_id"), F.count(F.lit(1)).alias("group_size")))
    mapped = df.select(id_col, key).join(heads, key, "left")
    return mapped.select(
        id_col,
        F.coalesce("canonical_id", id_col).alias("canonical_id"),
        F.coalesce(F.col("canonical_id") != F.col(id_col), F.lit(False)).alias("is_duplicate"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"))


def dedup_merge(customers: DataFrame) -> DataFrame:
    """Map every customer to the lowest id sharing its exact email (NULL emails map to themselves)."""
    return merge_duplicates(customers, "email", "customer_id")


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer (all customers): order count and revenue over orders with an amount."""
    per = (orders.where(F.col("total_amount").isNotNull() & F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")))
    return (customers.select("customer_id").join(per, "customer_id", "left")
            .select("customer_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("revenue", F.lit(0).cast("decimal(22,2)")).alias("revenue")))


def segment_rule(orders: F.Column, revenue: F.Column) -> F.Column:
    """High Value (≥10 orders and ≥1500 revenue), Regular (≥5), New Customers (≥1), else At Risk."""
    return first_match([
        ((orders >= 10) & (revenue >= 1500), "High Value"),
        (orders >= 5, "Regular"),
        (orders >= 1, "New Customers"),
    ], "At Risk")


def segments(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers per order segment with mean revenue and mean order count."""
    per = customer_orders(customers, orders).withColumn(
        "segment", segment_rule(F.col("orders"), F.col("revenue")))
    return per.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("revenue").cast("double")).alias("avg_revenue"),
        F.avg(F.col("orders").cast("double")).alias("avg_orders"))


def rfm_base(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Recency (whole days to ``as_of``), frequency and monetary per ordering customer."""
    per = (orders.where(F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull())
           .groupBy("customer_id")
           .agg(F.max("order_ts").alias("_latest"), F.count(F.lit(1)).alias("frequency"),
                F.sum("total_amount").alias("monetary")))
    return per.select("customer_id", floor_days_between("_latest", F.lit(as_of)).alias("recency"),
                      "frequency", "monetary")


def _score(ranked: DataFrame, n: int, r_edges, m_edges) -> DataFrame:
    if n > 1:
        f = F.greatest(F.lit(1), F.expr(f"(5 * (_frank - 1) + {n - 2}) div {n - 1}")).cast("int")
    else:
        f = F.lit(1)
    scored = ranked.select(
        "customer_id", "recency", "frequency", "monetary",
        (F.lit(6) - bin_by_edges(F.col("recency"), r_edges)).cast("int").alias("r_score"),
        f.alias("f_score"),
        bin_by_edges(F.col("monetary"), m_edges).alias("m_score"))
    return scored.withColumn("rfm_score", F.concat(
        F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def _edges(ranked: DataFrame, fn, *args):
    """Recency and monetary edges computed concurrently (each is a few small Spark jobs)."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=2) as pool:
        r = pool.submit(fn, ranked, "recency", QUINTILES, *args)
        m = pool.submit(fn, ranked, "monetary", QUINTILES, *args)
        return r.result(), m.result()


def rfm_scores(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Quintile scores of recency (reversed), frequency and monetary, and their 3-digit code.

    Recency and monetary edges are exact interpolated quintiles; a value's bin is one plus
    the number of edges strictly below it, so tied values share a bin. Frequency is scored by
    the rank of (frequency, customer_id). The rank is computed by a distributed range sort,
    the edges by bracketed exact selection; no step gathers all customers in one task.
    """
    ranked = global_rank(rfm_base(orders, as_of), [F.col("frequency"), F.col("customer_id")], "_frank")
    n = ranked.count()
    return _score(ranked, n, *_edges(ranked, exact_quantiles))


def rfm_scores_approx(orders: DataFrame, as_of: datetime, accuracy: int = 1000) -> DataFrame:
    """RFM scores with recency and monetary edges from approximate quantiles.

    With ``accuracy`` 1000 each edge's rank is within n/1000 of the exact edge's rank, so a
    customer's score moves by at most one and only near an edge. Frequency stays exact.
    """
    ranked = global_rank(rfm_base(orders, as_of), [F.col("frequency"), F.col("customer_id")], "_frank")
    n = ranked.count()
    return _score(ranked, n, *_edges(ranked, approx_quantiles, accuracy))


def rfm_segment_rule(r: F.Column, m: F.Column) -> F.Column:
    """Champions (R 5 and M 5), Loyal (R ≥ 4), Potential (R 3), At Risk (R 2), else Lost."""
    return first_match([
        ((r == 5) & (m == 5), "Champions"),
        (r >= 4, "Loyal"),
        (r == 3, "Potential"),
        (r == 2, "At Risk"),
    ], "Lost")


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Customers and revenue per RFM segment."""
    return (scores.withColumn("segment", rfm_segment_rule(F.col("r_score"), F.col("m_score")))
            .groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                    F.sum("monetary").cast("decimal(22,2)").alias("revenue")))


def contact_audit(shoppers: DataFrame) -> DataFrame:
    """Database-style contact checks on stored rows: null and malformed email, phone not
    ddd-dddd, null address."""
    email, phone = F.col("email"), F.col("phone")
    return shoppers.agg(
        F.count(F.lit(1)).alias("total"),
        count_if(email.isNull()).alias("null_email"),
        count_if(email.isNotNull() & ~email.like("%@%.%")).alias("bad_email"),
        count_if(phone.isNotNull() & ~phone.rlike("^[0-9]{3}-[0-9]{4}$")).alias("bad_phone"),
        count_if(F.col("address").isNull()).alias("null_address"))


def address_flags(customers: DataFrame) -> DataFrame:
    """Per customer address defect flags: zip, state code, PO box, missing, foreign."""
    return customers.select(
        "customer_id", "state",
        (F.col("zip_code").isNull() | ~F.col("zip_code").rlike(r"^[0-9]{5}(-[0-9]{4})?$")).alias("bad_zip"),
        F.coalesce(~F.col("state").isin(*US_STATE_CODES), F.lit(True)).alias("bad_state"),
        F.coalesce(F.lower(F.col("address")).startswith("po box"), F.lit(False)).alias("po_box"),
        F.col("address").isNull().alias("missing_address"),
        F.coalesce(~F.col("country").isin(*DOMESTIC_COUNTRIES), F.lit(True)).alias("foreign_country"))


def address_audit(customers: DataFrame) -> DataFrame:
    """Per state (exact text): address defect counts, valid share and its band."""
    flags = address_flags(customers.where(F.col("state").isNotNull()))
    any_bad = F.col("bad_zip") | F.col("bad_state") | F.col("po_box") | F.col("missing_address") | F.col(
        "foreign_country")
    agg = flags.groupBy("state").agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(F.col("bad_zip")).alias("bad_zip"), count_if(F.col("bad_state")).alias("bad_state"),
        count_if(F.col("po_box")).alias("po_box"), count_if(F.col("missing_address")).alias("missing_address"),
        count_if(F.col("foreign_country")).alias("foreign_country"), count_if(~any_bad).alias("valid"))
    share = pct("valid", "customers")
    return agg.select("state", "customers", "bad_zip", "bad_state", "po_box", "missing_address",
                      "foreign_country", "valid", share.alias("valid_share"),
                      first_match([(share >= 99, "excellent"), (share >= 98, "good")], "needs_attention")
                      .alias("band"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers, active ones, retention and revenue per cohort (month of the first order) and month since."""
    month = F.trunc("order_ts", "month")
    valid = orders.where((F.col("total_amount") > 0) & F.col("customer_id").isNotNull())
    active = valid.groupBy("customer_id", month.alias("month")).agg(F.sum("total_amount").alias("spent"))
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = lambda later: F.months_between(later, "cohort_month").cast("int")
    seen = (active.join(cohorts, "customer_id").groupBy("cohort_month", since("month").alias("month_number"))
            .agg(F.count(F.lit(1)).alias("active"), F.sum("spent").alias("revenue")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers")).withColumn("_one", F.lit(1))
    last = F.broadcast(active.agg(F.max("month").alias("_last")).withColumn("_one", F.lit(1)))
    grid = sizes.join(last, "_one").select("cohort_month", "customers", F.explode(F.sequence(F.lit(0), since("_last"))).alias("month_number"))
    money = F.coalesce(F.col("revenue").cast("decimal(22,2)"), F.lit(0).cast("decimal(22,2)"))
    rows = grid.join(seen, ["cohort_month", "month_number"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return rows.select("cohort_month", "month_number", "customers", "active", pct("active", "customers").alias("retention"), money.alias("revenue"))
