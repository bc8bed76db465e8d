"""Anomaly-model jobs: fit and save the isolation forest, score payments, measure recall.

Models and tables written by these jobs live under the session's shared
work folder (``spark.checkpoint.dir``), keyed by the tables folder, so a
scoring job finds the model its training job saved.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paysentry.functions.columns import PAYMENT_FEATURES, anomaly_type, lit_ts
from paysentry.models.isolation_forest import IsolationForest, IsolationForestModel
from paysentry.operators import flags as fl
from paysentry.operators.monitoring import score_profile
from paysentry.plans.context import RunContext
from paysentry.plans.core import context, marts_dir
from paysentry.session import dataset_tag, new_run_dir, work_dir
from paysentry.sources import snapshots

FLAG_TABLE_COLUMNS = [*fl.FLAG_COLUMNS, "flagged_at"]


def model_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    return work_dir(spark, "models", dataset_tag(tables_dir), name)


def record_fit(spark: SparkSession, path: str, parameters: dict, metrics: dict) -> None:
    """Keep a fit's parameters and metrics beside its model, and append them to the history of all fits."""
    rows = [(k, str(v), None) for k, v in parameters.items()] + [(k, None, float(v)) for k, v in metrics.items()]
    record = spark.createDataFrame(rows, "key string, parameter string, metric double").coalesce(1)
    snapshots.append_rows(record.withColumns({"run": F.lit(uuid.uuid4().hex), "model_path": F.lit(path)}),
                          work_dir(spark, "run_metrics"))
    snapshots.replace_table(record, f"{path}/fit_record")


def train_anomaly_model(spark: SparkSession, ctx: RunContext, path: str, num_trees: int = 100,
                        contamination: float = 0.05, seed: int = 42) -> tuple[IsolationForestModel, DataFrame]:
    """Fit on all current payments, save, record metrics; returns the model and training scores."""
    est = IsolationForest(PAYMENT_FEATURES, num_trees=num_trees, contamination=contamination, seed=seed)
    scores = new_run_dir(spark, "training_scores")
    model = est.fit(ctx.payment_features, scores)
    model.save(spark, path)
    scored = spark.read.parquet(scores).withColumn("flagged", F.col("anomaly_score") > model.cutoff)
    summary = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if("flagged").alias("k")).first()
    snapshots.replace_table(score_profile(scored.select(F.col("anomaly_score").alias("score"))), f"{path}/score_profile")
    rate = round(summary["k"] / summary["n"], 4) if summary["n"] else 0.0
    record_fit(spark, path,
               {"model": "isolation_forest", "contamination": contamination, "n_estimators": num_trees,
                "random_state": seed, "features": json.dumps(PAYMENT_FEATURES), "n_samples": summary["n"]},
               {"cut_off": model.cutoff, "n_flagged": summary["k"], "flag_rate": rate})
    return model, scored


def anomaly_model_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the isolation forest (100 trees, 5% contamination, seed 42) and score its training rows."""
    ctx = context(spark, tables_dir)
    _, scored = train_anomaly_model(spark, ctx, model_dir(spark, tables_dir, "anomaly"))
    return scored.select("payment_id", "anomaly_score", "flagged")


def anomaly_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameters and metrics of the last anomaly model fit, one row per key; fits a model if there is none."""
    path = model_dir(spark, tables_dir, "anomaly")
    if not snapshots.exists(spark, f"{path}/fit_record"):
        train_anomaly_model(spark, context(spark, tables_dir), path)
    return spark.read.parquet(f"{path}/fit_record")


def load_or_train(spark: SparkSession, tables_dir: str, ctx: RunContext) -> IsolationForestModel:
    path = model_dir(spark, tables_dir, "anomaly")
    if snapshots.exists(spark, f"{path}/metadata"):
        return IsolationForestModel.load(spark, path)
    model, _ = train_anomaly_model(spark, ctx, path)
    return model


def score_payments(model: IsolationForestModel, features_full: DataFrame, run_ts=None) -> DataFrame:
    """Every payment's model score, batch-normalised, with its flag and type.

    ``features_full`` is ``payment_features(enriched, carry=("payment_date",
    "amount"))``. Flagged when s exceeds the saved cut-off; anomaly_score is
    (s - min s) / (max s - min s) over the batch, 0 when all are equal. The
    scores are kept in a table before, so that no payment is scored twice.
    """
    spark = features_full.sparkSession
    path = new_run_dir(spark, "payment_scores")
    model.score(features_full, keep=("vendor_id", "daily_payment_count", "src_payment_date", "src_amount")).write.parquet(path)
    s = spark.read.parquet(path)
    norm = fl.min_max_normalise(s, "anomaly_score", "_norm")
    ts = lit_ts(run_ts) if run_ts is not None else F.localtimestamp()
    return norm.select(
        "payment_id", "vendor_id", F.col("src_payment_date").alias("payment_date"),
        F.col("src_amount").alias("amount"), F.col("_norm").cast(DecimalType(6, 4)).alias("anomaly_score"),
        anomaly_type(F.col("daily_payment_count"), F.col("src_amount")).alias("anomaly_type"),
        ts.alias("flagged_at"), F.col("anomaly_score").alias("raw_score"), "flagged")


def publish_flags(ctx: RunContext, marts: str, run_ts=None) -> DataFrame:
    """Score every current payment and publish the flags with each vendor's highest score; returns the flags."""
    spark = ctx.spark
    model = load_or_train(spark, ctx.root, ctx)
    scored = score_payments(model, ctx.payment_features_full, run_ts or dt.datetime.now().replace(microsecond=0))
    snapshots.publish_snapshot(spark, f"{marts}/flags", {
        "payment_anomaly_flags": scored.where("flagged").select(*FLAG_TABLE_COLUMNS),
        "vendor_worst_anomaly": fl.worst_anomaly(ctx.t.vendor_master, scored)})
    return snapshots.read_snapshot_table(spark, f"{marts}/flags", "payment_anomaly_flags")


def payment_anomaly_scoring(spark: SparkSession, tables_dir: str, run_ts=None,
                            out_dir: str | None = None) -> DataFrame:
    """Score every current payment with the saved model; replace the flags table.

    Also stores each vendor's highest anomaly score over all its payments.
    Returns the flags table as published.
    """
    return publish_flags(context(spark, tables_dir), out_dir or marts_dir(spark, tables_dir), run_ts)


def planted_pattern_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per planted pattern: planted, caught by the detector and recall; plus ordinary payments."""
    ctx = context(spark, tables_dir)
    path = model_dir(spark, tables_dir, "anomaly")
    if snapshots.exists(spark, f"{path}/metadata"):
        scored = IsolationForestModel.load(spark, path).score(ctx.payment_features)
    else:   # a new fit has scored these very payments
        _, scored = train_anomaly_model(spark, ctx, path)
    return pattern_recall(scored, ctx.t.payment_labels)


def pattern_recall(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Recall per label pattern and the flagged share of unlabelled rows ('none').

    A pattern none of whose payments are scored has planted 0 and recall NULL."""
    lab = labels.select(F.col("payment_id").alias("_lid"), "planted_pattern").dropDuplicates(["_lid"])
    j = scored.select("payment_id", "flagged").join(lab, F.col("payment_id") == F.col("_lid"), "left")
    g = j.groupBy(F.coalesce("planted_pattern", F.lit("none")).alias("planted_pattern")).agg(
        F.count(F.lit(1)).alias("planted"), F.count_if("flagged").alias("caught"))
    none = labels.sparkSession.createDataFrame([("none",)], "planted_pattern string")
    patterns = labels.where(F.col("planted_pattern").isNotNull()).select("planted_pattern").union(none).distinct()
    g = patterns.join(g, "planted_pattern", "left").fillna(0, ["planted", "caught"])
    return g.select("planted_pattern", "planted", "caught",
                    F.when(F.col("planted") > 0, F.col("caught") / F.col("planted")).alias("recall"))
