"""The chance that a new customer buys again within some months, learned from customers won earlier.

A logistic regression looks only at what is known when the first purchase is over: what was bought, when,
through which channel, and whether returns were among it.  Later lines serve as outcomes of the customers
to learn from, never as facts.  Spark fits the model over all of them, without a sample.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchwise.functions.channels import selling_channel
from catchwise.functions.columns import ts_literal

MONTHS = 6
FACTS = ("lines", "receipts", "spend", "spend_squared", "quantity", "returned", "ecomm", "styled", "hour", "weekend", "winter", "autumn")


def next_purchase(lines: DataFrame) -> DataFrame:
    """(customer_id, one, two): the two earliest times at which each customer bought; returns are no purchases.

    Ranking keeps those two before the shuffle, so a customer with many lines sends few.
    """
    order = Window.partitionBy("customer_id").orderBy("closed_at")
    return (lines.where("customer_id is not null and closed_at is not null and coalesce(amount, 0) >= 0")
            .select("customer_id", "closed_at").withColumn("_rank", F.dense_rank().over(order)).where("_rank <= 2")
            .groupBy("customer_id").agg(F.min("closed_at").alias("one"), F.max("closed_at").alias("two")))


def first_purchase_facts(lines: DataFrame) -> DataFrame:
    """One row per customer whose first purchase is dated: its time and the facts about it.

    Only lines at the very first moment count, and ranking keeps those alone before the shuffle.
    """
    order = Window.partitionBy("customer_id").orderBy(F.col("closed_at").asc_nulls_first())
    opening = (lines.where("customer_id is not null").withColumn("_rank", F.rank().over(order))
               .where("_rank = 1 and closed_at is not null").drop("_rank", "loaded_at").distinct())
    amount, channel = F.coalesce("amount", F.lit(0.0)), selling_channel(F.trim("store_id"))
    spend = F.log1p(F.greatest(F.sum(amount), F.lit(0.0)))
    flag = lambda c: F.max(F.coalesce(c, F.lit(False)).cast("double"))
    month = F.month("closed_at")
    return opening.groupBy("customer_id", "closed_at").agg(
        F.log1p(F.count("*")).alias("lines"), F.count_distinct("receipt_id").cast("double").alias("receipts"),
        spend.alias("spend"), (spend * spend).alias("spend_squared"),
        F.log1p(F.greatest(F.sum(F.coalesce("quantity", F.lit(0))), F.lit(0))).alias("quantity"), flag(amount < 0).alias("returned"),
        flag(channel == "ECOMM").alias("ecomm"), flag(channel == "TRENDSEND").alias("styled"),
        (F.hour("closed_at") / 24).alias("hour"), F.dayofweek("closed_at").isin(1, 7).cast("double").alias("weekend"),
        month.isin(1, 2, 3).cast("double").alias("winter"), month.isin(10, 11, 12).cast("double").alias("autumn"))


def _score(learned: DataFrame, asked: DataFrame) -> DataFrame:
    kinds = {r["again"]: r["count"] for r in learned.groupBy("again").count().collect()}
    if len(kinds) < 2:
        return asked.withColumn("probability", F.lit(float(next(iter(kinds), 0.5))))
    vectors = VectorAssembler(inputCols=list(FACTS), outputCol="facts")
    model = LogisticRegression(featuresCol="facts", labelCol="again", regParam=1e-3, maxIter=50).fit(vectors.transform(learned))
    return model.setProbabilityCol("chances").transform(vectors.transform(asked)).withColumn("probability", vector_to_array("chances")[1])


def repeat_purchase_scores(lines: DataFrame, learn_before, score_from, score_before, months: int = MONTHS) -> DataFrame:
    """(customer_id, probability) for the customers first seen from `score_from` to before `score_before`.

    With nobody to learn from everyone gets a half, and where all did the same everyone gets that outcome.
    """
    facts = first_purchase_facts(lines)
    t = F.col("closed_at")
    later = F.when(F.col("one") > t, F.col("one")).when(F.col("two") > t, F.col("two"))
    again = F.coalesce(later <= t + F.make_ym_interval(F.lit(0), F.lit(months)), F.lit(False)).cast("double")
    learned = facts.where(t < ts_literal(learn_before)).join(next_purchase(lines), "customer_id", "left").select(*FACTS, again.alias("again")).checkpoint()
    asked = facts.where((t >= ts_literal(score_from)) & (t < ts_literal(score_before)))
    return _score(learned, asked).select("customer_id", "probability")
