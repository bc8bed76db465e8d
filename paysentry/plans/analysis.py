"""Analysis jobs: planted-pattern injection, approximate aggregates, backfill, mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentry.operators import analytics as an
from paysentry.operators import inject as inj
from paysentry.plans.core import context
from paysentry.plans.sql import base_ctes, round_ratio_sql, with_ctes


def inject_velocity_spike(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Planted velocity spikes: chosen vendors pay up to 12 invoices on one day."""
    return inj.inject_velocity_spike(context(spark, tables_dir, materialize=False).t.invoices, seed=seed)


def inject_round_number(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Planted round amounts: 50,000-500,000 in thousands, paid just after the due date."""
    return inj.inject_round_number(context(spark, tables_dir, materialize=False).t.invoices, seed=seed)


def inject_burst(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Planted bursts: chosen vendors pay five invoices within three days."""
    return inj.inject_burst(context(spark, tables_dir, materialize=False).t.invoices, seed=seed)


def union_planted_payments(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Current payments plus every planted payment, labelled by pattern."""
    ctx = context(spark, tables_dir, materialize=False)
    inv = ctx.t.invoices
    return inj.union_planted(ctx.current_rows, inj.inject_velocity_spike(inv, seed=seed),
                             inj.inject_round_number(inv, seed=seed), inj.inject_burst(inv, seed=seed))


def approx_distinct_invoices_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: payments and an estimate of distinct invoices they settle."""
    return an.approx_distinct_invoices(context(spark, tables_dir, materialize=False).current_rows)


def approx_vendor_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: approximate median, 90th and 99th percentile payment amounts."""
    return an.approx_amount_quantiles(context(spark, tables_dir, materialize=False).current_rows)


def monthly_rule_label_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vendor's rule label as of each month end from 2022-01 to 2024-09."""
    ctx = context(spark, tables_dir, materialize=False)
    return an.monthly_rule_labels(ctx.enriched, ctx.t.purchase_orders, ctx.t.vendor_master)


def _backfill_sql() -> str:
    late = round_ratio_sql("late_sum", "late_n", 2, 8)
    disp = round_ratio_sql("disputed", "n", 4, 6)
    return with_ctes(*base_ctes()[:2], """months AS (
  SELECT CAST(last_day(d) AS DATE) AS as_of
  FROM generate_series(DATE '2022-01-01', DATE '2024-09-01', INTERVAL 1 MONTH) t(d))""", f"""agg AS (
  SELECT m.as_of, e.vendor_id, COUNT(*) AS n, SUM(e.days_late) AS late_sum, COUNT(e.days_late) AS late_n,
    COUNT(*) FILTER (WHERE e.is_disputed) AS disputed, MAX(e.payment_date) AS last_date
  FROM months m JOIN enriched e ON e.payment_date <= m.as_of
  WHERE e.vendor_id IN (SELECT vendor_id FROM vendor_master)
  GROUP BY m.as_of, e.vendor_id)""", f"""scored AS (
  SELECT a.as_of, a.vendor_id,
    COALESCE({late}, CAST(0 AS DECIMAL(8,2))) AS late, {disp} AS disp,
    date_diff('day', a.last_date, a.as_of) AS rec, v.credit_tier
  FROM agg a JOIN vendor_master v ON a.vendor_id = v.vendor_id)""", body="""
SELECT as_of, vendor_id, pts AS rule_points,
  CASE WHEN pts >= 4 THEN 'high' WHEN pts >= 2 THEN 'medium' ELSE 'low' END AS risk_label
FROM (SELECT as_of, vendor_id, CAST(
  (CASE WHEN late > 30 THEN 2 WHEN late > 15 THEN 1 ELSE 0 END)
  + (CASE WHEN disp > 0.08 THEN 2 WHEN disp > 0.04 THEN 1 ELSE 0 END)
  + (CASE WHEN rec > 90 THEN 1 ELSE 0 END) + (CASE WHEN credit_tier = 'C' THEN 1 ELSE 0 END) AS INTEGER) AS pts
  FROM scored) s""")


MONTHLY_RULE_LABEL_BACKFILL_SQL = _backfill_sql()


def vendor_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each analyst question, the riskiest vendor it names."""
    ctx = context(spark, tables_dir, materialize=False)
    return an.vendor_mentions(ctx.t.chat_questions, ctx.rule_scores)


VENDOR_MENTIONS_SQL = with_ctes(*base_ctes(), body="""
SELECT question_id, vendor_id, vendor_name, risk_score FROM (
  SELECT q.question_id, r.vendor_id, r.vendor_name, r.risk_score,
    ROW_NUMBER() OVER (PARTITION BY q.question_id ORDER BY r.risk_score DESC NULLS LAST, r.vendor_id) AS rn
  FROM chat_questions q JOIN rules r
    ON q.question IS NOT NULL AND r.vendor_name IS NOT NULL
   AND EXISTS (SELECT 1 FROM unnest(string_split(lower(r.vendor_name), '-')) t(p)
               WHERE length(p) > 3 AND contains(lower(q.question), p))) m
WHERE rn = 1""")


def dormant_vendor_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors silent for 60 days or more that then get five or more payments within three days."""
    return an.dormant_bursts(context(spark, tables_dir, materialize=False).current_rows)


DORMANT_VENDOR_BURSTS_SQL = with_ctes(*base_ctes()[:1], """days AS (
  SELECT vendor_id, payment_date, COUNT(*) AS n, SUM(amount) AS total,
    LAG(payment_date) OVER (PARTITION BY vendor_id ORDER BY payment_date) AS before
  FROM current_payments WHERE vendor_id IS NOT NULL AND payment_date IS NOT NULL GROUP BY vendor_id, payment_date)""",
                                      body="""
SELECT d.vendor_id, d.payment_date AS burst_start, d.before AS previous_payment_date,
  CAST(d.payment_date - d.before AS INTEGER) AS silent_days, CAST(SUM(e.n) AS BIGINT) AS n_payments,
  CAST(SUM(e.total) AS DECIMAL(22,2)) AS total_amount
FROM days d JOIN days e ON e.vendor_id = d.vendor_id AND e.payment_date - d.payment_date BETWEEN 0 AND 2
WHERE d.payment_date - d.before >= 60 GROUP BY ALL HAVING SUM(e.n) >= 5""")
