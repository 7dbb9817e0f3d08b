"""Default-risk scoring of credit records with Spark ML.

A logistic regression over product, amount, rate, tenor, income, employment
and spending features. Training is distributed (gradient aggregation across
executors); the fitted model is a small vector broadcast to score every row.
The hold-out split is by a hash of the record id, so it is stable across runs
and partitionings and uses every row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.credit import customer_fields, email_key

NUMERIC = ["loan_amount", "interest_rate", "tenor_months", "annual_income", "monthly_transactions", "avg_ticket"]
CATEGORICAL = ["credit_product", "employment_status", "common_category"]
HOLD_OUT_BUCKETS = 5
HASHED_FEATURES = 1024


def risk_features(transit: DataFrame) -> DataFrame:
    """One row per staged record: id, customer, label (default or not), split and raw features."""
    c = customer_fields(F.col("CUSTOMER"))
    bucket = F.pmod(F.xxhash64(F.coalesce(F.col("TXID"), F.lit(""))), F.lit(HOLD_OUT_BUCKETS))
    return transit.select(
        F.col("TXID").alias("txid"),
        email_key(F.variant_get(customer_fields(F.col("CUSTOMER")), "$.email", "string")).alias("email"),
        F.when(F.col("PAYMENT_STATUS").isNotNull(), (F.col("PAYMENT_STATUS") == "Default").cast("double")).alias("label"),
        F.when(bucket == 0, "test").otherwise("train").alias("split"),
        F.col("LOAN_AMOUNT").cast("double").alias("loan_amount"),
        F.col("INTEREST_RATE").cast("double").alias("interest_rate"),
        F.col("TENOR_MONTHS").cast("double").alias("tenor_months"),
        F.variant_get(c, "$.annual_income", "string").try_cast("double").alias("annual_income"),
        F.col("MONTHLY_TRANSACTIONS").cast("double").alias("monthly_transactions"),
        F.col("AVG_TRANSACTION_AMOUNT").cast("double").alias("avg_ticket"),
        F.coalesce(F.col("CREDIT_PRODUCT"), F.lit("unknown")).alias("credit_product"),
        F.coalesce(F.variant_get(c, "$.employment_status", "string"), F.lit("unknown")).alias("employment_status"),
        F.coalesce(F.col("COMMON_CATEGORY"), F.lit("unknown")).alias("common_category"),
    )


def risk_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    imputed = [f"{n}_i" for n in NUMERIC]
    stages = [Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median")]
    # Text values are hashed to places, so no list of them has to fit the driver.
    stages.append(FeatureHasher(inputCols=CATEGORICAL, outputCol="hashed", numFeatures=HASHED_FEATURES))
    stages.append(VectorAssembler(inputCols=[*imputed, "hashed"], outputCol="features"))
    stages.append(
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter, standardization=True)
    )
    return Pipeline(stages=stages)


def fit_risk_model(features: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit on the training split rows that have a label."""
    train = features.filter((F.col("split") == "train") & F.col("label").isNotNull())
    return risk_pipeline(reg_param).fit(train)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every record with its default score (probability of default)."""
    return model.transform(features).select(
        "txid", "email", "split", "label", vector_to_array(F.col("probability"))[1].alias("default_score")
    )


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out split."""
    test = scored.filter((F.col("split") == "test") & F.col("label").isNotNull())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="default_score", labelCol="label", metricName="areaUnderROC")
    return float(evaluator.evaluate(test))


def rank_customers(scored: DataFrame) -> DataFrame:
    """One row per customer with loans, the highest score among them and its rank, riskiest first.

    Equal scores share a rank. Scores are counted first, so the ranking runs
    over distinct scores; records without a customer are left out.
    """
    customers = scored.where("email IS NOT NULL").groupBy("email").agg(
        F.count(F.lit(1)).alias("loans"), F.max("default_score").alias("default_score")
    )
    sizes = customers.groupBy("default_score").agg(F.count(F.lit(1)).alias("customers"))
    above = F.sum("customers").over(Window.orderBy(F.col("default_score").desc())) - F.col("customers") + 1
    ranks = sizes.select("default_score", above.alias("risk_rank"))
    return customers.join(ranks, "default_score").select("risk_rank", "email", "loans", "default_score").orderBy(
        "risk_rank", "email"
    )
