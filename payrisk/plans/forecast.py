"""Forecasts which senders will soon send alerted transfers."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.facts import distinct_alerts, distinct_transfers, wall_time

#: How far ahead a forecast looks, and how far back "recent" goes.
HORIZON = timedelta(days=30)
FEATURES = ("alerts", "recent_alerts", "transfers", "recent_transfers", "amount")


def sender_history(t: DataFrame, f: DataFrame, cutoff: datetime, known: datetime | None = None) -> DataFrame:
    """One row per sender with a transfer up to ``cutoff``: its features then, and
    ``alerted``, whether it sent an alerted transfer in the 30 days after.

    Features use transfers and alerts up to ``cutoff``. The outcome uses alerts
    up to ``known``, or all alerts. Counts and amounts are on a log scale.
    """
    at, end = wall_time(cutoff), wall_time(cutoff + HORIZON)
    logged = distinct_alerts(f) if known is None else distinct_alerts(f.where(F.col("fraud_time") <= wall_time(known)))
    per_transfer = logged.groupBy("txn_id").agg(F.count_if(F.col("fraud_time") <= at).alias("alerts"), F.lit(True).alias("alerted"))
    sent = (distinct_transfers(t.where(F.col("txn_time") <= end)).select("txn_id", "sender_account_id", "amount", "txn_time")
            .join(per_transfer, "txn_id", "left"))
    past = F.col("txn_time") <= at
    recent = past & (F.col("txn_time") > wall_time(cutoff - HORIZON))

    def total(rows, value):
        return F.log1p(F.coalesce(F.sum(F.when(rows, value)), F.lit(0)).cast("double"))
    return (sent.groupBy("sender_account_id")
            .agg(total(past, F.col("alerts")).alias("alerts"), total(recent, F.col("alerts")).alias("recent_alerts"),
                 total(past, F.lit(1)).alias("transfers"), total(recent, F.lit(1)).alias("recent_transfers"),
                 total(past, F.greatest("amount", F.lit(0))).alias("amount"),
                 F.coalesce(F.bool_or(~past & F.col("alerted")), F.lit(False)).alias("alerted"))
            .where(F.col("transfers") > 0))


def fit_forecast(history: DataFrame) -> PipelineModel | None:
    """A logistic regression on the features of :func:`sender_history`; None
    unless there are senders of both outcomes to learn from."""
    if history.select("alerted").distinct().count() < 2:
        return None
    rows = history.withColumn("label", F.col("alerted").cast("double"))
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            LogisticRegression(regParam=0.01)]).fit(rows)


def forecast(history: DataFrame, model: PipelineModel | None) -> DataFrame:
    """(sender_account_id, score, alerted). Without a model, more alerts so far mean a higher score."""
    if model is None:
        return history.select("sender_account_id", (1 - F.exp(-F.col("alerts"))).alias("score"), "alerted")
    return model.transform(history).select("sender_account_id", vector_to_array("probability")[1].alias("score"), "alerted")


def predict_alerted_senders(t: DataFrame, f: DataFrame, out: str) -> DataFrame:
    """Forecast the last 30 days from what was known before them.

    The model learns from the 30 days before that, so nothing after the cutoff
    reaches a score. It is kept in ``<out>/model`` for later data. The chance
    that an alerted sender ranks above another one goes to ``<out>/quality``;
    it is NULL where all senders have the same outcome.
    """
    spark = t.sparkSession
    newest = t.agg(F.max("txn_time")).first()[0] or datetime(1970, 1, 3)
    cutoff = newest - HORIZON
    model = fit_forecast(sender_history(t, f, cutoff - HORIZON, known=cutoff))
    if model is not None:
        model.write().overwrite().save(f"{out}/model")
    forecast(sender_history(t, f, cutoff), model).write.mode("overwrite").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    quality = None
    if scores.select("alerted").distinct().count() == 2:
        quality = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(
            scores.withColumn("label", F.col("alerted").cast("double")))
    spark.createDataFrame([(cutoff, quality)], "cutoff timestamp_ntz, ranking_quality double").write.mode("overwrite").parquet(f"{out}/quality")
    return scores
