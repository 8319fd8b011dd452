"""A fraud-probability model learned from confirmed labels (Spark MLlib logistic regression).

Training and scoring are distributed MLlib jobs over the payment table; features are plain
Column expressions, so the same feature code serves training and scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.fraud import RISK_WEIGHTS

# Labelled rows whose id is divisible by this are held out for evaluation.
HOLDOUT_MODULUS = 5


def features(payments: DataFrame) -> DataFrame:
    """Numeric model inputs per payment; missing values become 0 with a missing-value flag."""
    def flag(c: F.Column) -> F.Column:
        return F.when(c, 1.0).otherwise(0.0)
    cols = {
        "log_amount": F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))),
        "attempts": F.coalesce(F.col("attempts").cast("double"), F.lit(0.0)),
        "risk_score": F.coalesce(F.col("risk_score").cast("double"), F.lit(0.0)),
        "unscreened": flag(F.col("risk_score").isNull()),
        "indicators": F.coalesce(F.size("indicators").cast("double"), F.lit(0.0)),
        "gift": flag(F.coalesce(F.col("is_gift"), F.lit(False))),
        "rush": flag(F.coalesce(F.col("is_rush"), F.lit(False))),
        "mismatch": flag(F.coalesce(F.col("is_mismatch"), F.lit(False))),
        "failed": flag(F.col("status") == "failed"),
        "no_order": flag(F.col("order_id").isNull()),
        "no_location": flag(F.col("location").isNull()),
    }
    for name in RISK_WEIGHTS:
        factor = F.col(f"risk_factors.{name}")
        cols[f"f_{name}"] = F.coalesce(factor, F.lit(0.0))
        cols[f"f_{name}_missing"] = flag(factor.isNull())
    return payments.select("payment_id", "is_fraud", *[c.alias(n) for n, c in cols.items()])



def _feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("payment_id", "is_fraud")]


def split(feats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled training rows and labelled held-out rows (payment_id divisible by the modulus)."""
    labelled = feats.where(F.col("is_fraud").isNotNull()).withColumn("label", F.col("is_fraud").cast("double"))
    held = (F.col("payment_id") % HOLDOUT_MODULUS) == 0
    return labelled.where(~held), labelled.where(held)


def fit(train: DataFrame) -> PipelineModel:
    """Standardised features into an L2-regularised logistic regression (deterministic)."""
    names = _feature_names(train.drop("label"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=30),
    ])
    return pipeline.fit(train)


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    """payment_id and the model's fraud probability for every payment."""
    scored = model.transform(feats)
    return scored.select("payment_id", vector_to_array("probability")[1].alias("fraud_probability"))


def holdout_auc(model: PipelineModel, held: DataFrame) -> float:
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(model.transform(held))
