"""Purchase propensity of sessions: will a session end in a payment?

Features come from a session's first three minutes, payments apart: searches,
clicks, orders, distinct clicked products, the share of clicks on self-operated
products, and the time span. A logistic
regression (Spark MLlib, trained distributed) is fitted on a seeded split of
the sessions and scores every session.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.actions import is_click, is_order, is_pay, is_search, valid_id
from landfall.settings import maybe_broadcast

WATCH_MS = 180_000
FEATURES = ["searches", "clicks", "orders", "products", "self_share", "span_min", "log_actions"]


def session_features(landed: DataFrame, products: DataFrame, watch_ms: int = WATCH_MS) -> DataFrame:
    """Per session: label ``paid``, whether that was ``decided`` while watched, and the features.

    All sessions are watched for the same time from their first action on, whether they
    pay later or not, so that how much is known of a session does not give the answer away.
    """
    kinds = {"search": is_search(), "click": is_click(), "order": is_order(), "pay": is_pay()}
    time = F.col("time")
    # read twice below, so decoded once and kept
    rows = landed.filter(F.col("session_id").isNotNull()).select(
        "session_id",
        "click_product_id",
        F.when(F.col("action_time_ms") >= 0, F.col("action_time_ms")).alias("time"),
        *[kind.alias(name) for name, kind in kinds.items()],
    ).checkpoint()
    sessions = rows.groupBy("session_id").agg(
        F.min(time).alias("start_ms"), F.min(F.when(F.col("pay"), time)).alias("pay_ms"), F.bool_or("pay").alias("paid")
    )
    seller = products.select(F.col("product_id").cast("int").alias("click_product_id"), "seller_type")
    before = (
        rows.join(sessions.select("session_id", "start_ms"), "session_id")
        .filter((time < F.col("start_ms") + watch_ms) & ~F.col("pay"))
        .join(maybe_broadcast(seller), "click_product_id", "left")
    )
    feats = before.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if("search").alias("searches"),
        F.count_if("click").alias("clicks"),
        F.count_if("order").alias("orders"),
        F.count_distinct(F.when(valid_id(F.col("click_product_id")), F.col("click_product_id"))).alias("products"),
        F.count_if(F.col("seller_type") == "self_operated").alias("self_clicks"),
        F.min("time").alias("t0"),
        F.max("time").alias("t1"),
    )
    out = sessions.join(feats, "session_id", "left").fillna(0, subset=["actions", "searches", "clicks", "orders", "products", "self_clicks"])
    return out.select(
        "session_id",
        F.col("paid").cast("double").alias("paid"),
        F.coalesce(F.col("pay_ms") < F.col("start_ms") + watch_ms, F.lit(False)).alias("decided"),
        *[F.col(c).cast("double").alias(c) for c in ("searches", "clicks", "orders", "products")],
        F.when(F.col("clicks") > 0, F.col("self_clicks") / F.col("clicks")).otherwise(0.0).alias("self_share"),
        F.coalesce((F.col("t1") - F.col("t0")) / 60000.0, F.lit(0.0)).alias("span_min"),
        F.log1p(F.col("actions").cast("double")).alias("log_actions"),
    )


def train_propensity_model(features: DataFrame, train_fraction: float = 0.8, seed: int = 7):
    """Fit scaler + logistic regression on a seeded split; returns (model, test rows).

    Sessions that paid while they were watched are in neither part.
    """
    train, test = features.filter("NOT decided").randomSplit([train_fraction, 1 - train_fraction], seed=seed)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="paid", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(train), test


def session_purchase_propensity(landed: DataFrame, products: DataFrame) -> DataFrame:
    """Every session with its features, whether it paid, and the model's payment probability."""
    feats = session_features(landed, products).checkpoint()  # training goes over them several times
    model, _ = train_propensity_model(feats)
    scored = model.transform(feats)
    return scored.select(
        "session_id",
        *FEATURES[:4],
        F.col("paid").cast("boolean").alias("paid"),
        vector_to_array("probability")[1].alias("propensity"),
    )
