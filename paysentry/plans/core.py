"""Core jobs: current payments, enrichment, vendor statistics, marts and rule scores.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; the
``*_SQL`` constant beside a job restates its result in DuckDB SQL over the
raw tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.operators import features as feat
from paysentry.plans.context import RunContext
from paysentry.plans.sql import (FEATURES_CTE, base_ctes, flag_ctes, with_ctes)
from paysentry.session import apply_defaults, dataset_tag, work_dir
from paysentry.sources import snapshots


def context(spark: SparkSession, tables_dir: str, **kw) -> RunContext:
    apply_defaults(spark)
    return RunContext(spark, tables_dir, **kw)


# ---------------------------------------------------------------- payments

def payment_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per payment_id: latest load wins, copies and re-deliveries dropped."""
    return context(spark, tables_dir, materialize=False).current


PAYMENT_DEDUPE_SQL = with_ctes(*base_ctes()[:1], body="SELECT * FROM current_payments")


def enriched_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current payment with its invoice's dates, status, lateness and amount ratio."""
    return context(spark, tables_dir, materialize=False).enriched


ENRICHED_PAYMENTS_SQL = with_ctes(*base_ctes()[:2], body="SELECT * FROM enriched")


# ---------------------------------------------------------------- vendors

def vendor_payment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vendor volume, lateness, disputes, amount spread, recency and orders per payment."""
    return context(spark, tables_dir, materialize=False).stats


VENDOR_PAYMENT_STATS_SQL = with_ctes(*base_ctes()[:3], body="SELECT * FROM stats")


def vendor_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid vendors' statistics with credit tier and category from the vendor master."""
    return context(spark, tables_dir, materialize=False).profile


VENDOR_PROFILE_SQL = with_ctes(*base_ctes()[:3], body="""
SELECT s.vendor_id, s.payment_count, s.avg_days_late, s.dispute_rate, s.stddev_payment_amount,
  s.days_since_last_payment, s.po_to_payment_ratio, v.credit_tier, v.category
FROM stats s LEFT JOIN vendor_master v ON s.vendor_id = v.vendor_id""")


def marts_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the marts of a tables folder are published: ``summary`` holds the vendor summary, ``flags`` the payment flags."""
    return work_dir(spark, "marts", dataset_tag(tables_dir))


def publish_summary(ctx: RunContext, marts: str, summary: DataFrame) -> DataFrame:
    """Publish the next version of the vendor summary; returns it as published."""
    snapshots.publish_snapshot(ctx.spark, f"{marts}/summary", {"vendor_risk_summary": summary})
    return snapshots.read_snapshot_table(ctx.spark, f"{marts}/summary", "vendor_risk_summary")


def rebuild_marts(ctx: RunContext, marts: str) -> DataFrame:
    """Publish empty payment flags and a summary without scores; returns the summary."""
    empty_flags = ctx.rule_flags.limit(0).withColumn("flagged_at", F.lit(None).cast("timestamp_ntz"))
    snapshots.publish_snapshot(ctx.spark, f"{marts}/flags", {"payment_anomaly_flags": empty_flags})
    return publish_summary(ctx, marts, ctx.summary)


def transform_marts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The vendor risk summary mart: every vendor, its statistics, empty model columns.

    Replaces the summary table and writes a zero-row anomaly flags table with
    its final column types, under ``out_dir`` (default: the marts of these
    tables). Scoring and explanation later publish new versions of the same
    two tables. Returns the summary as published.
    """
    ctx = context(spark, tables_dir, materialize=False)
    return rebuild_marts(ctx, out_dir or marts_dir(spark, tables_dir))


TRANSFORM_MARTS_SQL = with_ctes(*base_ctes()[:4], body="""
SELECT *, CAST(NULL AS DECIMAL(6,4)) AS risk_score, CAST(NULL AS VARCHAR) AS risk_label,
  CAST(NULL AS DECIMAL(6,4)) AS anomaly_score, NULL AS shap_values,
  CAST(NULL AS TIMESTAMP) AS scored_at
FROM summary""")


def vendor_rule_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vendor labelled low / medium / high by the business rule, with a stand-in score."""
    return context(spark, tables_dir, materialize=False).rule_scores


VENDOR_RULE_SCORES_SQL = with_ctes(*base_ctes(), body="""
SELECT vendor_id, vendor_name, category, credit_tier, payment_count, avg_days_late, dispute_rate,
  days_since_last_payment, rule_points, risk_label, risk_score
FROM rules""")


# ---------------------------------------------------------------- features

def payment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six anomaly-model features per current payment."""
    return context(spark, tables_dir, materialize=False).payment_features


PAYMENT_FEATURES_SQL = with_ctes(*base_ctes()[:2], FEATURES_CTE, body="""
SELECT payment_id, vendor_id, amount, days_late, is_disputed_int, payment_to_invoice_ratio,
  amount_zscore, daily_payment_count
FROM features""")


def standardized_payment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six payment features centred and scaled by their population deviation."""
    ctx = context(spark, tables_dir)
    f = ctx.payment_features
    return feat.standardize(f, feat.feature_moments(f))


def _std_sql() -> str:
    cols = ["amount", "days_late", "is_disputed_int", "payment_to_invoice_ratio", "amount_zscore",
            "daily_payment_count"]
    mom = ", ".join(f"AVG(COALESCE(CAST({c} AS DOUBLE), 0.0)) AS {c}_mu, "
                    f"STDDEV_POP(COALESCE(CAST({c} AS DOUBLE), 0.0)) AS {c}_sd" for c in cols)
    sel = ", ".join(f"(COALESCE(CAST(f.{c} AS DOUBLE), 0.0) - m.{c}_mu) / CASE WHEN m.{c}_sd IS NULL OR m.{c}_sd = 0 "
                    f"THEN 1.0 ELSE m.{c}_sd END AS {c}" for c in cols)
    return with_ctes(*base_ctes()[:2], FEATURES_CTE, f"moments AS (SELECT {mom} FROM features)",
                     body=f"SELECT f.payment_id, {sel} FROM features f CROSS JOIN moments m")


STANDARDIZED_PAYMENT_FEATURES_SQL = _std_sql()


def category_code_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category -> zero-based code in code-point order, as fitted with the risk model."""
    return context(spark, tables_dir, materialize=False).code_map


CATEGORY_CODE_MAP_SQL = with_ctes(*base_ctes()[:3], body="""
SELECT category, CAST(DENSE_RANK() OVER (ORDER BY category) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT v.category FROM stats s JOIN vendor_master v ON s.vendor_id = v.vendor_id
      WHERE s.vendor_id IS NOT NULL AND v.category IS NOT NULL) c""")


def vendor_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight risk-model features per paid vendor, in model order."""
    return context(spark, tables_dir, materialize=False).vendor_features


VENDOR_FEATURES_SQL = with_ctes(*base_ctes()[:3], """profile AS (
  SELECT s.*, v.credit_tier, v.category FROM stats s LEFT JOIN vendor_master v ON s.vendor_id = v.vendor_id
  WHERE s.vendor_id IS NOT NULL)""", """codes AS (
  SELECT category, DENSE_RANK() OVER (ORDER BY category) - 1 AS code
  FROM (SELECT DISTINCT category FROM profile WHERE category IS NOT NULL) c)""", body="""
SELECT p.vendor_id, CAST(p.avg_days_late AS DOUBLE) AS avg_days_late, p.payment_count,
  CAST(p.dispute_rate AS DOUBLE) AS dispute_rate, p.days_since_last_payment, p.po_to_payment_ratio,
  p.stddev_payment_amount,
  CASE WHEN p.credit_tier = 'A' THEN 0 WHEN p.credit_tier = 'B' THEN 1 WHEN p.credit_tier = 'C' THEN 2
       ELSE 1 END AS credit_tier_encoded,
  CAST(COALESCE(c.code, 0) AS INTEGER) AS category_encoded
FROM profile p LEFT JOIN codes c ON p.category = c.category""")


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vendor weights n / (k x n_label) balancing the three rule labels."""
    ctx = context(spark, tables_dir, materialize=False)
    return feat.balanced_weights(ctx.rule_scores).select("vendor_id", "risk_label", "weight")


BALANCED_CLASS_WEIGHTS_SQL = with_ctes(*base_ctes(), """lab AS (SELECT * FROM rules WHERE risk_label IS NOT NULL)""",
                                       body="""
SELECT l.vendor_id, l.risk_label,
  CAST((SELECT COUNT(*) FROM lab) AS DOUBLE)
    / ((SELECT COUNT(DISTINCT risk_label) FROM lab) * c.n) AS weight
FROM lab l JOIN (SELECT risk_label, COUNT(*) AS n FROM lab GROUP BY risk_label) c
  ON l.risk_label = c.risk_label""")


# ---------------------------------------------------------------- screening

def payment_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments flagged by the velocity, round-amount and z-score rules, typed and scored."""
    return context(spark, tables_dir).rule_flags


PAYMENT_RULE_FLAGS_SQL = with_ctes(*flag_ctes(), body="SELECT * FROM flags")


def vendor_worst_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's highest payment anomaly score, flagged or not (0 when none)."""
    return context(spark, tables_dir).rule_worst


VENDOR_WORST_ANOMALY_SQL = with_ctes(*flag_ctes(), body="""
SELECT v.vendor_id, CAST(COALESCE(w.m, 0) AS DECIMAL(6,4)) AS worst_anomaly_score
FROM vendor_master v LEFT JOIN (SELECT vendor_id, MAX(anomaly_score) AS m FROM rule_scored
                                WHERE vendor_id IS NOT NULL GROUP BY vendor_id) w
  ON v.vendor_id = w.vendor_id""")


def payment_flag_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current payments, how many the rule screen flags, and the flagged share (4 decimals)."""
    from pyspark.sql import functions as F

    s = context(spark, tables_dir).rule_scored_payments
    return s.agg(F.count(F.lit(1)).alias("n_payments"), F.count_if("flagged").alias("n_flagged")).select(
        "n_payments", "n_flagged",
        F.when(F.col("n_payments") > 0, F.round(F.col("n_flagged") / F.col("n_payments"), 4)).alias("flag_rate"))


PAYMENT_FLAG_RATE_SQL = with_ctes(*flag_ctes(), body="""
SELECT COUNT(*) AS n_payments, COUNT(*) FILTER (WHERE flagged) AS n_flagged,
  CASE WHEN COUNT(*) > 0 THEN round(COUNT(*) FILTER (WHERE flagged) / COUNT(*), 4) END AS flag_rate
FROM rule_scored""")


def distinct_anomaly_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anomaly types present among the rule flags, for the type filter."""
    from paysentry.operators import flags as fl

    return fl.distinct_anomaly_types(context(spark, tables_dir).rule_flags)


DISTINCT_ANOMALY_TYPES_SQL = with_ctes(*flag_ctes(), body="""
SELECT DISTINCT anomaly_type FROM flags WHERE anomaly_type IS NOT NULL""")
