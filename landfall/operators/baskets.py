"""Association rules over the categories that are paid for together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.id_lists import valid_ids
from landfall.schemas import MISSING_INT
from landfall.settings import shared_dir


def paid_category_rules(landed: DataFrame, min_percent: int = 1, min_baskets: int = 3) -> DataFrame:
    """One row (antecedent, consequent, baskets, confidence, lift) per frequent set and member.

    A basket is the set of categories that one row pays for. A set of categories is
    frequent when ``min_percent`` of all baskets, and at least ``min_baskets``, hold all
    of it. Frequent sets come from parallel FP-growth.
    """
    shared_dir(landed.sparkSession)
    ids = F.array_distinct(F.array_remove(valid_ids(F.col("pay_category_ids")), MISSING_INT))
    baskets = landed.select(ids.alias("items")).filter(F.size("items") > 0).checkpoint(eager=True)
    total = baskets.count()
    least = max(min_baskets, -(-total * min_percent // 100))
    # half a basket below the limit, so that rounding cannot move it
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(total, 1))).fit(baskets)
    sets = model.freqItemsets.filter(F.col("freq") >= least).select(F.array_sort("items").alias("items"), "freq").checkpoint()
    rules = sets.filter(F.size("items") > 1).select(
        "items", F.col("freq").alias("baskets"), F.explode("items").alias("consequent")
    ).withColumn("others", F.array_remove("items", F.col("consequent")))
    left = sets.select(F.col("items").alias("others"), F.col("freq").alias("with_others"))
    right = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("with_consequent"))
    confidence = F.col("baskets") / F.col("with_others")
    return rules.join(left, "others").join(right, "consequent").select(
        F.array_join(F.col("others").cast("array<string>"), ",").alias("antecedent"),
        "consequent",
        "baskets",
        confidence.alias("confidence"),
        (confidence / (F.col("with_consequent") / F.lit(total))).alias("lift"),
    )
