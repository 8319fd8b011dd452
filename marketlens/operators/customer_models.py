"""Models of what past customers will do next: who stops ordering, and who will spend how much.

Both learn from the same picture of each customer at a cutoff date and from what happened after it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Customers whose id is divisible by this are held out for evaluation.
HOLDOUT_MODULUS = 5
RECENT_DAYS = (30, 90, 180, 365)


def histories(orders: DataFrame, returns: DataFrame, cutoff: datetime) -> DataFrame:
    """One row of model inputs per customer with an order before ``cutoff``, from orders and returns before it.

    Counts and amounts enter as logarithms. Orders are summed per customer before they meet the returns, so
    one account with a large share of all orders is no hot key.
    """
    past = orders.where((F.col("order_ts") < F.lit(cutoff)) & F.col("customer_id").isNotNull())
    age = F.datediff(F.lit(cutoff), "order_ts")
    spent = F.greatest(F.coalesce("total_amount", F.lit(0)), F.lit(0)).cast("double")
    per = past.groupBy("customer_id").agg(
        F.min(age).cast("double").alias("days_since_last"), F.max(age).cast("double").alias("days_since_first"),
        F.count(F.lit(1)).cast("double").alias("orders"), F.sum(spent).alias("spent"), F.max(spent).alias("largest"),
        *[F.sum((age <= days).cast("double")).alias(f"orders_{days}") for days in RECENT_DAYS],
        *[F.sum(F.when(age <= days, spent).otherwise(0.0)).alias(f"spent_{days}") for days in RECENT_DAYS])
    back = returns.where((F.col("return_date") < F.lit(cutoff.date())) & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("returns"))
    rate = F.col("orders") * 365 / (F.col("days_since_first") + 30)
    rows = per.join(back, "customer_id", "left").withColumn("returns", F.coalesce("returns", F.lit(0.0)))
    return rows.select("customer_id", *[F.log1p(name).alias(name) for name in rows.columns if name != "customer_id"],
                       F.log1p(rate).alias("yearly_orders"), F.log1p(F.col("spent") / F.col("orders")).alias("mean_order"))


def with_outcomes(customers: DataFrame, orders: DataFrame, cutoff: datetime, until: datetime) -> DataFrame:
    """Add whether each customer ``churned``, by ordering nothing from ``cutoff`` to ``until``, and the ``actual_value`` of those orders."""
    later = orders.where((F.col("order_ts") >= F.lit(cutoff)) & (F.col("order_ts") < F.lit(until)) & F.col("customer_id").isNotNull())
    value = F.coalesce(F.sum(F.when(F.col("total_amount") > 0, F.col("total_amount"))), F.lit(0)).cast("decimal(22,2)")
    after = later.groupBy("customer_id").agg(value.alias("actual_value"), F.lit(False).alias("churned"))
    return customers.join(after, "customer_id", "left").withColumns({
        "churned": F.coalesce("churned", F.lit(True)), "actual_value": F.coalesce("actual_value", F.lit(0).cast("decimal(22,2)"))})


def held_out() -> Column:
    return F.pmod("customer_id", F.lit(HOLDOUT_MODULUS)) == 0


def _fit(customers: DataFrame, *learners) -> PipelineModel:
    """Fit ``learners`` on standardised inputs of the customers that are not held out."""
    inputs = [name for name in customers.columns if name not in ("customer_id", "churned", "actual_value")]
    steps = [VectorAssembler(inputCols=inputs, outputCol="inputs"), StandardScaler(inputCol="inputs", outputCol="features", withMean=True), *learners]
    spent = F.col("actual_value").cast("double")
    return Pipeline(stages=steps).fit(customers.where(~held_out()).select(
        *inputs, F.col("churned").cast("double").alias("label"), (spent > 0).cast("double").alias("bought"), F.log(F.greatest(spent, F.lit(0.01))).alias("log_spent")))


def fit_churn(customers: DataFrame) -> PipelineModel:
    """Logistic regression of ``churned``."""
    return _fit(customers, LogisticRegression(regParam=0.01, maxIter=50))


def fit_value(customers: DataFrame) -> PipelineModel:
    """Who will spend anything, by logistic regression, and the logarithm of how much, by a linear one on those who did."""
    return _fit(customers, LogisticRegression(labelCol="bought", predictionCol="buys", regParam=0.01, maxIter=50),
                LinearRegression(labelCol="log_spent", weightCol="bought", regParam=0.1))


def churn_probability(model: PipelineModel, customers: DataFrame) -> DataFrame:
    return model.transform(customers).withColumn("churn_probability", vector_to_array("probability")[1])


def predicted_value(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Expected spend: the chance to spend anything times the expected amount.

    The amount is the prediction turned back from its logarithm, times the training customers' mean ratio of
    spent to predicted, in which each counts once, whatever they spend.
    """
    scored = model.transform(customers).withColumn("_amount", F.exp("prediction"))
    ratio = scored.where(~held_out() & (F.col("actual_value") > 0)).agg(F.avg(F.col("actual_value").cast("double") / F.col("_amount"))).first()[0]
    return scored.withColumn("predicted_value", vector_to_array("probability")[1] * F.col("_amount") * ratio)


def area_under_roc(scored: DataFrame) -> float:
    """How well ``churn_probability`` sorts churned customers before the others: 0.5 is chance, 1 perfect."""
    judged = scored.select(F.col("churned").cast("double").alias("label"), F.col("churn_probability").alias("rawPrediction"))
    return BinaryClassificationEvaluator().evaluate(judged)


def rank_correlation(scored: DataFrame) -> float:
    """Spearman's correlation of ``predicted_value`` with ``actual_value``; ties share their mean rank."""
    pairs = VectorAssembler(inputCols=["predicted_value", "actual_value"], outputCol="pair").transform(
        scored.select("predicted_value", F.col("actual_value").cast("double").alias("actual_value")))
    return float(Correlation.corr(pairs, "pair", "spearman").first()[0].toArray()[0, 1])
