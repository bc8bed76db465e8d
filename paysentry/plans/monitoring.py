"""Jobs that watch over time: vendors' flag rates, the model's scores, and the vendor master itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paysentry.functions.columns import DEFAULT_AS_OF_TS
from paysentry.models.isolation_forest import IsolationForestModel
from paysentry.operators import duplicates as dup
from paysentry.operators import monitoring as mon
from paysentry.operators.history import changed_entries
from paysentry.plans.anomaly import model_dir, train_anomaly_model
from paysentry.plans.core import context
from paysentry.plans.landed import IncrementalMerge, payment_incremental_merge
from paysentry.plans.sql import flag_ctes, with_ctes
from paysentry.session import new_run_dir
from paysentry.sources import snapshots


def flag_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors whose flagged payments per day rose or fell lastingly, and when, as opposed to single bad days."""
    ctx = context(spark, tables_dir)
    return mon.flag_rate_shifts(ctx.rule_flags, ctx.enriched)


FLAG_RATE_SHIFTS_SQL = with_ctes(*flag_ctes(), """days AS (
  SELECT vendor_id, unnest(generate_series(MIN(payment_date), MAX(payment_date), INTERVAL 1 DAY))::DATE AS d
  FROM current_payments WHERE vendor_id IS NOT NULL AND payment_date IS NOT NULL GROUP BY vendor_id)""", """daily AS (
  SELECT days.vendor_id, d, COUNT(f.payment_id) AS c
  FROM days LEFT JOIN flags f ON f.vendor_id = days.vendor_id AND f.payment_date = d GROUP BY days.vendor_id, d)""", """sums AS (
  SELECT vendor_id, d, ROW_NUMBER() OVER w AS k, SUM(c) OVER w AS f, COUNT(*) OVER v AS n, SUM(c) OVER v AS t,
    stddev_pop(c) OVER v AS s
  FROM daily WINDOW w AS (PARTITION BY vendor_id ORDER BY d), v AS (PARTITION BY vendor_id))""", body="""
SELECT vendor_id, d AS last_day_before, f / k AS rate_before, (t - f) / (n - k) AS rate_after,
  abs(f * n - k * t) / n / (s * sqrt(n)) AS strength
FROM sums WHERE s > 0
QUALIFY ROW_NUMBER() OVER (PARTITION BY vendor_id ORDER BY abs(f * n - k * t) DESC, k) = 1 AND strength > 1.358""")


def anomaly_score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how far payments' anomaly scores have moved from those that the saved model was trained on.

    Landed payments are included. The model is fitted only if none was saved with its score profile."""
    path = model_dir(spark, tables_dir, "anomaly")
    state = new_run_dir(spark, "payment_merge")
    merged = payment_incremental_merge(spark, tables_dir, state)
    if not snapshots.exists(spark, f"{path}/score_profile"):
        stored = IncrementalMerge(spark, state).stored_payments()
        train_anomaly_model(spark, context(spark, tables_dir, current=stored), path)
    ctx = context(spark, tables_dir, current=merged, materialize=False)   # the features are read once
    scored = IsolationForestModel.load(spark, path).score(ctx.payment_features_full, keep=("src_payment_date",))
    return mon.score_drift(scored.withColumnsRenamed({"src_payment_date": "payment_date", "anomaly_score": "score"}),
                           spark.read.parquet(f"{path}/score_profile"))


def duplicate_vendors(spark: SparkSession, tables_dir: str, max_edits: int = 1) -> DataFrame:
    """Groups of vendor records that are probably one company, since split records hide a vendor's true risk."""
    return dup.duplicate_vendors(context(spark, tables_dir).t.vendor_master, max_edits)


def vendor_history_update(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_AS_OF_TS,
                          history_path: str | None = None) -> DataFrame:
    """The vendor history after appending what the current vendor master changed.

    New entries are appended to the Parquet table at ``history_path``
    (default: a copy of the given history in a new run folder); earlier
    entries are never rewritten, and a second run adds nothing.
    """
    t = context(spark, tables_dir).t
    if history_path is None:
        history_path = f"{new_run_dir(spark, 'vendor_history')}/vendor_history"
        t.vendor_history.write.mode("errorifexists").parquet(history_path)
    snapshots.append_rows(changed_entries(t.vendor_master, spark.read.parquet(history_path), run_ts), history_path)
    return spark.read.parquet(history_path)


VENDOR_HISTORY_UPDATE_SQL = """WITH old AS (
  SELECT * FROM vendor_history WHERE valid_from <= DATE '2024-09-30'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY vendor_id ORDER BY valid_from DESC, entry_id DESC) = 1),
new AS (
  SELECT m.vendor_id, m.category, m.credit_tier, m.is_active FROM vendor_master m LEFT JOIN old o ON o.vendor_id = m.vendor_id
  WHERE o.entry_id IS NULL OR (m.category, m.credit_tier, m.is_active) IS DISTINCT FROM (o.category, o.credit_tier, o.is_active))
SELECT entry_id, vendor_id, valid_from, category, credit_tier, is_active, recorded_at FROM vendor_history
UNION ALL
SELECT (SELECT COALESCE(MAX(entry_id), 0) FROM vendor_history) + ROW_NUMBER() OVER (ORDER BY vendor_id), vendor_id,
  DATE '2024-09-30', category, credit_tier, is_active, TIMESTAMP '2024-09-30 06:00:00' FROM new"""
