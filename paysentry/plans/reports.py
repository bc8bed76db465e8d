"""Report jobs: dashboards, rankings and KPIs over scored vendors and flags.

These reports read a scored vendor table and a flag table. As named jobs
over a tables folder they use the business-rule scores and the rule screen
(``vendor_rule_scores``, ``payment_rule_flags``) in place of the models, so
each has an exact reference; ``plans.daily`` runs the same operators on
the model outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.columns import (DEFAULT_AS_OF, DEFAULT_AS_OF_TS,
                                         dispute_points, lateness_points,
                                         recency_points, rule_label)
from paysentry.operators import attributions as att
from paysentry.operators import flags as fl
from paysentry.operators import reports as rep
from paysentry.operators import vendors as ven
from paysentry.plans.core import context
from paysentry.plans.sql import base_ctes, flag_ctes, with_ctes
from paysentry.sources.snapshots import append_rows

# ------------------------------------------------------------ flag reports


def anomaly_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged payments per anomaly type, most frequent first."""
    return fl.anomaly_type_counts(context(spark, tables_dir).rule_flags)


ANOMALY_TYPE_COUNTS_SQL = with_ctes(*flag_ctes(), body="""
SELECT anomaly_type, n_flags,
  CAST(ROW_NUMBER() OVER (ORDER BY n_flags DESC, anomaly_type ASC) AS INTEGER) AS rank
FROM (SELECT anomaly_type, COUNT(*) AS n_flags FROM flags WHERE anomaly_type IS NOT NULL
      GROUP BY anomaly_type) c""")


def anomaly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total flagged payments and one count per anomaly type."""
    return fl.anomaly_kpis(context(spark, tables_dir).rule_flags)


ANOMALY_KPIS_SQL = with_ctes(*flag_ctes(), body="""
SELECT COUNT(*) AS total_flags,
  COUNT(*) FILTER (WHERE anomaly_type = 'velocity_spike') AS velocity_spike,
  COUNT(*) FILTER (WHERE anomaly_type = 'round_number') AS round_number,
  COUNT(*) FILTER (WHERE anomaly_type = 'dormant_burst') AS dormant_burst
FROM flags""")


def daily_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged payments per payment date, for the anomaly timeline."""
    return fl.daily_flag_counts(context(spark, tables_dir).rule_flags)


DAILY_FLAG_COUNTS_SQL = with_ctes(*flag_ctes(), body="""
SELECT payment_date, COUNT(*) AS n_flags FROM flags WHERE payment_date IS NOT NULL GROUP BY payment_date""")


def vendor_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: flagged payments and their counts by type."""
    ctx = context(spark, tables_dir)
    return fl.vendor_flag_counts(ctx.t.vendor_master, ctx.rule_flags)


VENDOR_FLAG_COUNTS_SQL = with_ctes(*flag_ctes(), body="""
SELECT v.vendor_id, COALESCE(c.n, 0) AS n_flags, COALESCE(c.vs, 0) AS velocity_spike,
  COALESCE(c.rn, 0) AS round_number, COALESCE(c.db, 0) AS dormant_burst
FROM vendor_master v LEFT JOIN (
  SELECT vendor_id, COUNT(*) AS n,
    COUNT(*) FILTER (WHERE anomaly_type = 'velocity_spike') AS vs,
    COUNT(*) FILTER (WHERE anomaly_type = 'round_number') AS rn,
    COUNT(*) FILTER (WHERE anomaly_type = 'dormant_burst') AS db
  FROM flags WHERE vendor_id IS NOT NULL GROUP BY vendor_id) c ON v.vendor_id = c.vendor_id""")


def flags_with_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged payments with the vendor's name."""
    ctx = context(spark, tables_dir)
    return fl.flags_with_vendor(ctx.rule_flags, ctx.t.vendor_master)


FLAGS_WITH_VENDOR_SQL = with_ctes(*flag_ctes(), body="""
SELECT f.payment_id, f.vendor_id, v.vendor_name, f.payment_date, f.amount, f.anomaly_score, f.anomaly_type
FROM flags f LEFT JOIN vendor_master v ON f.vendor_id = v.vendor_id""")


def flags_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged payments ranked by anomaly score, most anomalous first."""
    return fl.flags_by_score(context(spark, tables_dir).rule_flags)


FLAGS_BY_SCORE_SQL = with_ctes(*flag_ctes(), body="""
SELECT ROW_NUMBER() OVER (ORDER BY anomaly_score DESC NULLS FIRST, payment_id ASC) AS rank,
  payment_id, vendor_id, anomaly_score, anomaly_type
FROM flags""")


def flags_of_type(spark: SparkSession, tables_dir: str, types=("velocity_spike", "round_number",
                                                                 "dormant_burst")) -> DataFrame:
    """Flagged payments whose type is one of ``types`` (default: all three)."""
    return fl.flags_of_type(context(spark, tables_dir).rule_flags, types)


FLAGS_OF_TYPE_SQL = with_ctes(*flag_ctes(), body="""
SELECT * FROM flags WHERE anomaly_type IN ('velocity_spike', 'round_number', 'dormant_burst')""")


# ------------------------------------------------------------ vendor reports

def risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors per risk label, plus the unlabelled ones."""
    return rep.risk_distribution(context(spark, tables_dir, materialize=False).rule_scores)


RISK_DISTRIBUTION_SQL = with_ctes(*base_ctes(), body="""
SELECT l.risk_label, COALESCE(c.n, 0) AS n_vendors
FROM (VALUES ('high'), ('medium'), ('low')) l(risk_label)
LEFT JOIN (SELECT risk_label, COUNT(*) AS n FROM rules GROUP BY risk_label) c ON l.risk_label = c.risk_label
UNION ALL
SELECT NULL, COUNT(*) FILTER (WHERE risk_label IS NULL) FROM rules""")


def risk_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total vendors, count per label and mean risk score."""
    return rep.risk_kpis(context(spark, tables_dir, materialize=False).rule_scores)


RISK_KPIS_SQL = with_ctes(*base_ctes(), body="""
SELECT COUNT(*) AS total_vendors, COUNT(*) FILTER (WHERE risk_label = 'high') AS high_vendors,
  COUNT(*) FILTER (WHERE risk_label = 'medium') AS medium_vendors,
  COUNT(*) FILTER (WHERE risk_label = 'low') AS low_vendors,
  AVG(CAST(risk_score AS DOUBLE)) AS mean_risk_score
FROM rules""")


def risk_vs_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk score against average lateness per vendor."""
    return rep.risk_vs_lateness(context(spark, tables_dir, materialize=False).rule_scores)


RISK_VS_LATENESS_SQL = with_ctes(*base_ctes(), body="""
SELECT vendor_id, vendor_name, category, risk_label, risk_score, avg_days_late FROM rules
WHERE risk_score IS NOT NULL AND avg_days_late IS NOT NULL""")


def vendors_by_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vendors ranked by risk score, riskiest first."""
    return rep.vendors_by_risk(context(spark, tables_dir, materialize=False).rule_scores)


VENDORS_BY_RISK_SQL = with_ctes(*base_ctes(), body="""
SELECT ROW_NUMBER() OVER (ORDER BY risk_score DESC NULLS LAST, vendor_id ASC) AS rank,
  vendor_id, vendor_name, category, risk_score, risk_label
FROM rules""")


def high_risk_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-risk vendors with the review page's figures."""
    ctx = context(spark, tables_dir)
    return rep.high_risk_vendors(ctx.rule_scores, ctx.rule_worst)


HIGH_RISK_VENDORS_SQL = with_ctes(*flag_ctes(), body="""
SELECT r.vendor_id, r.vendor_name, r.category, r.risk_score, r.avg_days_late, r.dispute_rate,
  r.payment_count, CAST(COALESCE(w.m, 0) AS DECIMAL(6,4)) AS anomaly_score
FROM rules r LEFT JOIN (SELECT vendor_id, MAX(anomaly_score) AS m FROM rule_scored
                         WHERE vendor_id IS NOT NULL GROUP BY vendor_id) w ON r.vendor_id = w.vendor_id
WHERE r.risk_label = 'high'""")


def top_high_risk(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k (default 5) highest-scoring high-risk vendors."""
    return rep.top_high_risk(context(spark, tables_dir, materialize=False).rule_scores, k)


TOP_HIGH_RISK_SQL = with_ctes(*base_ctes(), body="""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY risk_score DESC NULLS LAST, vendor_id) AS INTEGER) AS rank,
  vendor_id, vendor_name, category, risk_score, avg_days_late, dispute_rate, payment_count
FROM rules WHERE risk_label = 'high'
ORDER BY risk_score DESC NULLS LAST, vendor_id LIMIT 5""")


def tier_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All high vendors, the five riskiest medium and the five safest low vendors."""
    return rep.tier_samples(context(spark, tables_dir, materialize=False).rule_scores)


TIER_SAMPLES_SQL = with_ctes(*base_ctes(), """ranked AS (
  SELECT risk_label, vendor_id, vendor_name, category, risk_score,
    CAST(ROW_NUMBER() OVER (PARTITION BY risk_label ORDER BY
      CASE WHEN risk_label = 'low' THEN risk_score END ASC NULLS LAST,
      CASE WHEN risk_label <> 'low' THEN risk_score END DESC NULLS LAST, vendor_id) AS INTEGER) AS position
  FROM rules WHERE risk_label IS NOT NULL)""", body="""
SELECT risk_label, position, vendor_id, vendor_name, category, risk_score FROM ranked
WHERE risk_label = 'high' OR position <= 5""")


def vendor_by_name(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """The riskiest high vendor with a given name; with no name, one row per high vendor name."""
    return rep.vendor_by_name(context(spark, tables_dir, materialize=False).rule_scores, name)


VENDOR_BY_NAME_SQL = with_ctes(*base_ctes(), body="""
SELECT vendor_id, vendor_name, category, risk_score FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY vendor_name ORDER BY risk_score DESC NULLS LAST, vendor_id) AS rn
  FROM rules WHERE risk_label = 'high' AND vendor_name IS NOT NULL) r WHERE rn = 1""")


def digest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digest log newest first, the latest on top."""
    return rep.digest_history(context(spark, tables_dir, materialize=False).t.digest_log)


DIGEST_HISTORY_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY created_at DESC, id DESC) AS position,
  id, run_date, provider, model_version, narrative, created_at
FROM digest_log"""


# ------------------------------------------------------------ stand-in attributions

def _rule_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.rule_attributions(context(spark, tables_dir, materialize=False).rule_scores_full)


def mean_abs_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute attribution per feature over the explained high-risk vendors."""
    return att.mean_abs_attribution(_rule_attributions(spark, tables_dir))


def top_drivers(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each explained vendor's n (default 3) strongest drivers by magnitude."""
    return att.top_drivers(_rule_attributions(spark, tables_dir), n)


def attribution_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One display row per explained vendor and feature."""
    return att.attribution_rows(_rule_attributions(spark, tables_dir))


_ATTR_CTE = """attr AS (
  SELECT r.vendor_id, f.feature, f.i,
    CASE f.feature WHEN 'avg_days_late' THEN (lp - 1) / 6.0 WHEN 'dispute_rate' THEN (dp - 1) / 6.0
      WHEN 'days_since_last_payment' THEN (rp - 1) / 6.0 WHEN 'credit_tier_encoded' THEN (tp - 1) / 6.0
      ELSE 0.0 END AS value
  FROM rules r CROSS JOIN (VALUES ('avg_days_late', 0), ('payment_count', 1), ('dispute_rate', 2),
    ('days_since_last_payment', 3), ('po_to_payment_ratio', 4), ('stddev_payment_amount', 5),
    ('credit_tier_encoded', 6), ('category_encoded', 7)) f(feature, i)
  WHERE r.risk_label = 'high')"""

MEAN_ABS_ATTRIBUTION_SQL = with_ctes(*base_ctes(), _ATTR_CTE, body="""
SELECT feature, round(AVG(abs(value)), 6) AS mean_abs FROM attr GROUP BY feature""")

ATTRIBUTION_ROWS_SQL = with_ctes(*base_ctes(), _ATTR_CTE, body="""
SELECT vendor_id, feature,
  CASE feature WHEN 'avg_days_late' THEN 'Avg Days Late' WHEN 'payment_count' THEN 'Payment Count'
    WHEN 'dispute_rate' THEN 'Dispute Rate' WHEN 'days_since_last_payment' THEN 'Days Since Last Payment'
    WHEN 'po_to_payment_ratio' THEN 'PO to Payment Ratio' WHEN 'stddev_payment_amount' THEN 'Std Dev Payment Amount'
    WHEN 'credit_tier_encoded' THEN 'Credit Tier' ELSE 'Category' END AS display_name,
  value, CASE WHEN value > 0 THEN 'increases risk' ELSE 'decreases risk' END AS direction,
  CAST(ROW_NUMBER() OVER (PARTITION BY vendor_id ORDER BY value, i) AS INTEGER) AS position
FROM attr""")

TOP_DRIVERS_SQL = with_ctes(*base_ctes(), _ATTR_CTE, body="""
SELECT vendor_id, list(struct_pack(feature := feature, value := round(value, 6))
                      ORDER BY abs(round(value, 6)) DESC, i) [1:3] AS drivers
FROM attr GROUP BY vendor_id""")


# ------------------------------------------------------------ evaluation stand-ins

def _stand_in_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule labels against the same rule without the credit-tier point."""
    r = context(spark, tables_dir, materialize=False).rule_scores
    pts = (lateness_points(F.col("avg_days_late")) + dispute_points(F.col("dispute_rate"))
           + recency_points(F.col("days_since_last_payment")))
    return r.where(F.col("risk_label").isNotNull()).select(
        F.col("risk_label").alias("true_label"), rule_label(pts).alias("predicted_label"))


def risk_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors by true and predicted risk label (stand-in prediction)."""
    return rep.confusion_matrix(_stand_in_predictions(spark, tables_dir))


_PRED_CTE = """pairs AS (
  SELECT risk_label AS true_label,
    CASE WHEN lp + dp + rp >= 4 THEN 'high' WHEN lp + dp + rp >= 2 THEN 'medium' ELSE 'low' END AS predicted_label
  FROM rules WHERE risk_label IS NOT NULL),
cells AS (
  SELECT t.l AS true_label, p.l AS predicted_label,
    (SELECT COUNT(*) FROM pairs WHERE pairs.true_label = t.l AND pairs.predicted_label = p.l) AS n
  FROM (VALUES ('low'), ('medium'), ('high')) t(l) CROSS JOIN (VALUES ('low'), ('medium'), ('high')) p(l))"""

RISK_CONFUSION_MATRIX_SQL = with_ctes(*base_ctes(), _PRED_CTE, body="SELECT * FROM cells")


def risk_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per label with accuracy and averages."""
    return rep.classification_report(rep.confusion_matrix(_stand_in_predictions(spark, tables_dir)))


RISK_CLASSIFICATION_REPORT_SQL = with_ctes(*base_ctes(), _PRED_CTE, """per AS (
  SELECT l.l AS label,
    (SELECT SUM(n) FROM cells WHERE true_label = l.l) AS support,
    (SELECT SUM(n) FROM cells WHERE predicted_label = l.l) AS pred,
    (SELECT SUM(n) FROM cells WHERE true_label = l.l AND predicted_label = l.l) AS ok
  FROM (VALUES ('low'), ('medium'), ('high')) l(l)),
pr AS (
  SELECT label, support, ok,
    CASE WHEN pred > 0 THEN ok / pred ELSE 0.0 END AS precision,
    CASE WHEN support > 0 THEN ok / support ELSE 0.0 END AS recall FROM per),
prf AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM pr),
tot AS (SELECT SUM(support) AS total, SUM(ok) AS ok FROM prf)""", body="""
SELECT label, CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall,
  CAST(f1 AS DOUBLE) AS f1, CAST(support AS BIGINT) AS support FROM prf
UNION ALL SELECT 'accuracy', ok / total, ok / total, ok / total, total FROM tot
UNION ALL SELECT 'macro avg', AVG(precision), AVG(recall), AVG(f1), (SELECT total FROM tot) FROM prf
UNION ALL SELECT 'weighted avg', SUM(precision * support) / (SELECT total FROM tot),
  SUM(recall * support) / (SELECT total FROM tot), SUM(f1 * support) / (SELECT total FROM tot),
  (SELECT total FROM tot) FROM prf""")


# ------------------------------------------------------------ summary update and digest

def summary_score_update(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_AS_OF_TS) -> DataFrame:
    """Keyed update of the vendor summary with new scores; other rows unchanged."""
    from paysentry.functions.columns import lit_ts

    ctx = context(spark, tables_dir)
    r = ctx.rule_scores.where(F.col("risk_label").isNotNull())
    w = ctx.rule_worst.withColumnRenamed("vendor_id", "_wid")
    new = r.join(w, r["vendor_id"] == w["_wid"], "left").select(
        "vendor_id", "risk_score", "risk_label",
        F.col("worst_anomaly_score").alias("anomaly_score"), lit_ts(run_ts).alias("scored_at"))
    return ven.apply_scores(ctx.summary, new)


SUMMARY_SCORE_UPDATE_SQL = with_ctes(*flag_ctes(), body="""
SELECT s.vendor_id, s.vendor_name, s.category, s.credit_tier, s.avg_days_late, s.payment_count,
  s.dispute_rate, s.days_since_last_payment, s.po_to_payment_ratio,
  r.risk_score, r.risk_label,
  CASE WHEN r.risk_label IS NOT NULL THEN CAST(COALESCE(w.m, 0) AS DECIMAL(6,4)) END AS anomaly_score,
  NULL AS shap_values,
  CASE WHEN r.risk_label IS NOT NULL THEN TIMESTAMP '2024-09-30 06:00:00' END AS scored_at
FROM summary s JOIN rules r ON s.vendor_id = r.vendor_id
LEFT JOIN (SELECT vendor_id, MAX(anomaly_score) AS m FROM rule_scored WHERE vendor_id IS NOT NULL
           GROUP BY vendor_id) w ON s.vendor_id = w.vendor_id""")


def daily_digest(spark: SparkSession, tables_dir: str, narrative: str | None = None,
                 model_version: str = "risk-rules-v1", provider: str = "fact-sheet",
                 run_date=DEFAULT_AS_OF, run_ts=DEFAULT_AS_OF_TS, log_path: str | None = None) -> DataFrame:
    """The digest log after appending one row for this run (skipped with no high vendor).

    The new row takes the next id, the supplied narrative (by default the
    day's fact sheet from ``digest_context``), the run date, model version,
    provider and ``run_ts``. The row is appended to the Parquet log at
    ``log_path`` (default: a copy of the given log in a new run folder);
    earlier rows are never rewritten.
    """
    from paysentry.plans.briefs import digest_context_text
    from paysentry.session import new_run_dir

    ctx = context(spark, tables_dir)
    if log_path is None:
        log_path = f"{new_run_dir(spark, 'digest_log')}/digest_log"
        ctx.t.digest_log.write.mode("errorifexists").parquet(log_path)
    log = spark.read.parquet(log_path)
    has_high = ctx.rule_scores.where(F.col("risk_label") == "high").limit(1).count() > 0
    if not has_high:
        return log
    if narrative is None:
        narrative = digest_context_text(ctx.rule_scores, ctx.rule_flags, ctx.rule_scores_full)
    # One row, computed before the append so the write never races the read
    # of the largest id.
    row = rep.next_digest(log, narrative, run_date, model_version, provider, run_ts)
    row = spark.createDataFrame(row.collect(), row.schema)
    append_rows(row, log_path)
    return spark.read.parquet(log_path)
