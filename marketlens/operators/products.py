"""Catalog data quality, duplicate products, category analysis and price-band checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import combine_rows, count_if, first_match, pct
from marketlens.functions.ranking import global_rank


def quality_audit(products: DataFrame) -> DataFrame:
    """Products with data problems and the page's severity rule.

    Issues in order: Missing Name, Missing Price or Invalid Price (≤ 0), Missing Description,
    Missing Category, Missing Image. Severity starts 'low' and each issue updates it in that
    order (so no description plus no category is 'medium', but no category alone is 'high').
    """
    name, price = F.col("name"), F.col("price")
    no_desc, no_cat, no_img = F.col("description").isNull(), F.col("category").isNull(), F.col("image_url").isNull()
    issues = F.array_compact(F.array(
        F.when(name.isNull(), F.lit("Missing Name")),
        F.when(price.isNull(), F.lit("Missing Price")).when(price <= 0, F.lit("Invalid Price")),
        F.when(no_desc, F.lit("Missing Description")),
        F.when(no_cat, F.lit("Missing Category")),
        F.when(no_img, F.lit("Missing Image")),
    ))
    s = F.lit("low")
    s = F.when(name.isNull(), F.lit("critical")).otherwise(s)
    s = (F.when(price.isNull() & (s != "critical"), F.lit("high"))
         .when(price.isNotNull() & (price <= 0), F.lit("critical")).otherwise(s))
    s = F.when(no_desc & ~s.isin("critical", "high"), F.lit("medium")).otherwise(s)
    s = F.when(no_cat & (s == "low"), F.lit("high")).otherwise(s)
    s = F.when(no_img & (s == "low"), F.lit("medium")).otherwise(s)
    return (products.select("product_id", "sku", "name", issues.alias("issues"), s.alias("severity"))
            .where(F.size("issues") > 0))


def quality_kpis(products: DataFrame) -> DataFrame:
    """Clean share, missing descriptions and price problems in one row."""
    base = products.agg(
        F.count(F.lit(1)).alias("products"),
        count_if(F.col("description").isNull()).alias("missing_descriptions"),
        count_if(F.col("price").isNull() | (F.col("price") <= 0)).alias("price_issues"))
    flagged = quality_audit(products).agg(F.count(F.lit(1)).alias("flagged"))
    one = combine_rows(base, flagged)
    clean = F.col("products") - F.col("flagged")
    return one.select("products", clean.alias("clean_products"), pct(clean, "products").alias("clean_share"),
                      "missing_descriptions", "price_issues")


def duplicate_groups(products: DataFrame) -> DataFrame:
    """Groups of products sharing a SKU (confidence 100), then groups sharing an exact name
    not already shown as a SKU group's product name (confidence 95). Numbered DUP-P001..,
    SKU groups first, each by size descending then key ascending."""
    rep = F.struct(F.col("sku"), F.col("name"), F.col("category"))
    by_sku = (products.where(F.col("sku").isNotNull()).groupBy(F.col("sku").alias("_key"))
              .agg(F.count(F.lit(1)).alias("records"), F.min("product_id").alias("representative_id"),
                   F.min_by(rep, "product_id").alias("_rep"))
              .where(F.col("records") > 1)
              .select(F.lit(0).alias("_kind"), "_key", "records", "representative_id",
                      F.col("_rep.sku").alias("sku"),
                      F.coalesce(F.col("_rep.name"), F.lit("N/A")).alias("product_name"),
                      F.coalesce(F.col("_rep.category"), F.lit("N/A")).alias("category")))
    taken = by_sku.select(F.col("product_name").alias("_key")).distinct()
    by_name = (products.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("_key"))
               .agg(F.count(F.lit(1)).alias("records"), F.min("product_id").alias("representative_id"),
                    F.min_by(rep, "product_id").alias("_rep"))
               .where(F.col("records") > 1)
               .join(taken, "_key", "left_anti")
               .select(F.lit(1).alias("_kind"), "_key", "records", "representative_id",
                       F.col("_rep.sku").alias("sku"), F.col("_key").alias("product_name"),
                       F.coalesce(F.col("_rep.category"), F.lit("N/A")).alias("category")))
    ranked = global_rank(by_sku.unionByName(by_name),
                         [F.col("_kind"), F.col("records").desc(), F.col("_key")], "_seq")
    return ranked.select(
        F.concat(F.lit("DUP-P"), F.format_string("%03d", F.col("_seq"))).alias("group_id"),
        F.when(F.col("_kind") == 0, "Exact SKU Match").otherwise("Name Match").alias("match_type"),
        F.when(F.col("_kind") == 0, 100).otherwise(95).alias("confidence"),
        "records", "sku", "product_name", "category", "representative_id")


def category_analysis(products: DataFrame) -> DataFrame:
    """Per category (plus Uncategorized): size, mean positive price, completeness over five
    checks and the most frequent issue."""
    valid_price = F.col("price") > 0
    checks = (F.when(F.col("name").isNotNull(), 1).otherwise(0)
              + F.when(F.col("description").isNotNull(), 1).otherwise(0)
              + F.when(F.coalesce(valid_price, F.lit(False)), 1).otherwise(0)
              + F.when(F.col("image_url").isNotNull(), 1).otherwise(0)
              + F.when(F.coalesce(F.col("stock_quantity") > 0, F.lit(False)), 1).otherwise(0))
    agg = (products.groupBy("category")
           .agg(F.count(F.lit(1)).alias("products"),
                F.avg(F.when(valid_price, F.col("price")).cast("double")).alias("avg_price"),
                F.sum(checks).alias("_passed"),
                count_if(F.col("description").isNull()).alias("_desc"),
                count_if(F.col("image_url").isNull()).alias("_img"),
                count_if(F.col("price").isNull() | (F.col("price") <= 0)).alias("_price")))
    top = F.greatest("_desc", "_img", "_price")
    top_issue = first_match([
        (F.col("category").isNull(), "No category assigned"),
        (top == 0, "No issues"),
        (F.col("_desc") == top, "Missing descriptions"),
        (F.col("_img") == top, "Missing images"),
    ], "Invalid prices")
    return agg.select(F.coalesce(F.col("category"), F.lit("Uncategorized")).alias("category"), "products",
                      "avg_price", pct("_passed", F.col("products") * 5).alias("completeness"),
                      top_issue.alias("top_issue"))


# Price bands: label, inclusive lower bound, exclusive upper bound (None = open).
PRICE_BANDS = (("$0 - $25", 0, 25), ("$25 - $50", 25, 50), ("$50 - $100", 50, 100),
               ("$100 - $250", 100, 250), ("$250+", 250, None))


def price_band_validation(products: DataFrame) -> DataFrame:
    """Products and mean margin per price band with a health label, plus an Invalid/Missing row.

    A price of 0 is in the first band and also in the invalid row; negative and null
    prices are only in the invalid row.
    """
    price = F.col("price")
    band = first_match([((price >= lo) & (price < hi) if hi is not None else (price >= lo), label)
                        for label, lo, hi in PRICE_BANDS], None)
    margin = F.when(F.col("cost").isNotNull() & (price > 0),
                    (price - F.col("cost")).cast("double") * 100.0 / price.cast("double"))
    banded = (products.withColumn("price_range", band).where(F.col("price_range").isNotNull())
              .groupBy("price_range").agg(F.count(F.lit(1)).alias("products"), F.avg(margin).alias("avg_margin")))
    m = F.col("avg_margin")
    rows = banded.select(
        "price_range", "products", "avg_margin",
        F.when(m.isNull(), None).otherwise(first_match([(m >= 40, "Healthy"), (m >= 30, "Good"), (m >= 20, "Fair")],
                                                       "Needs Review")).alias("status"),
        F.when(m.isNull(), None).otherwise(first_match([(m >= 40, "Stable"), (m >= 30, "Growing"), (m >= 20, "Stable")],
                                                       "Declining")).alias("trend"))
    invalid = (products.where(price.isNull() | (price <= 0))
               .agg(F.count(F.lit(1)).alias("products")).where(F.col("products") > 0)
               .select(F.lit("Invalid/Missing").alias("price_range"), "products",
                       F.lit(None).cast("double").alias("avg_margin"), F.lit("Critical").alias("status"),
                       F.lit("Increasing").alias("trend")))
    return rows.unionByName(invalid)


def defect_counts(products: DataFrame) -> DataFrame:
    """Database-style catalog checks: zero-or-null price (negatives not counted) and null fields."""
    return products.agg(
        F.count(F.lit(1)).alias("total"),
        count_if(F.col("price").isNull() | (F.col("price") == 0)).alias("zero_or_null_price"),
        count_if(F.col("description").isNull()).alias("null_description"),
        count_if(F.col("category").isNull()).alias("null_category"),
        count_if(F.col("image_url").isNull()).alias("null_image"),
        count_if(F.col("name").isNull()).alias("null_name"))
