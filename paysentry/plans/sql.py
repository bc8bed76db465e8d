"""Reference SQL building blocks (DuckDB dialect) for checking the jobs.

Each job module composes these common table expressions into one statement
per job, named for what it computes. They restate the jobs' semantics in
plain SQL over the raw tables registered as views under their own names;
tests run both and compare.
"""

from __future__ import annotations


def round_ratio_sql(numer: str, denom: str, scale: int, precision: int) -> str:
    """Exact integer ratio rounded half away from zero, as DECIMAL(precision, scale)."""
    two = 2 * 10 ** scale
    return (f"CAST(CASE WHEN ({denom}) > 0 THEN sign({numer}) * ((abs({numer}) * {two} + ({denom})) "
            f"// (2 * ({denom}))) END / {10 ** scale} AS DECIMAL({precision},{scale}))")


CURRENT_PAYMENTS_CTE = """current_payments AS (
  SELECT payment_id, invoice_id, vendor_id, payment_date, amount, is_disputed, loaded_at, replaced
  FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY payment_id) - 1 AS replaced,
      ROW_NUMBER() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC NULLS LAST, amount DESC NULLS LAST,
        CASE WHEN is_disputed THEN 0 WHEN NOT is_disputed THEN 1 ELSE 2 END,
        invoice_id ASC NULLS LAST, vendor_id ASC NULLS LAST, payment_date ASC NULLS LAST) AS rn
    FROM payments) d
  WHERE rn = 1)"""

ENRICHED_CTE = """enriched AS (
  SELECT p.payment_id, p.vendor_id, p.invoice_id, p.payment_date, p.amount, p.is_disputed,
    i.due_date, i.invoice_date, i.status AS invoice_status,
    CAST(date_diff('day', i.due_date, p.payment_date) AS INTEGER) AS days_late,
    CASE WHEN CAST(i.amount AS DOUBLE) <> 0
         THEN CAST(p.amount AS DOUBLE) / CAST(i.amount AS DOUBLE) END AS payment_to_invoice_ratio
  FROM current_payments p LEFT JOIN invoices i ON p.invoice_id = i.invoice_id)"""


def stats_cte(as_of: str = "2024-09-30") -> str:
    late = round_ratio_sql("a.late_sum", "a.late_n", 2, 8)
    disp = round_ratio_sql("a.disputed", "a.payment_count", 4, 6)
    return f"""stats AS (
  SELECT a.vendor_id, a.payment_count,
    COALESCE({late}, CAST(0 AS DECIMAL(8,2))) AS avg_days_late,
    {disp} AS dispute_rate,
    COALESCE(a.amount_avg, 0.0) AS avg_payment_amount,
    COALESCE(a.amount_sd, 0.0) AS stddev_payment_amount,
    a.last_payment_date,
    CAST(COALESCE(date_diff('day', a.last_payment_date, DATE '{as_of}'), 999) AS INTEGER)
      AS days_since_last_payment,
    COALESCE(po.po_count, 0) AS po_count,
    CAST(COALESCE(po.po_count, 0) AS DOUBLE) / a.payment_count AS po_to_payment_ratio
  FROM (SELECT vendor_id, COUNT(*) AS payment_count, SUM(days_late) AS late_sum,
          COUNT(days_late) AS late_n, COUNT(*) FILTER (WHERE is_disputed) AS disputed,
          AVG(CAST(amount AS DOUBLE)) AS amount_avg, STDDEV_SAMP(CAST(amount AS DOUBLE)) AS amount_sd,
          MAX(payment_date) AS last_payment_date
        FROM enriched GROUP BY vendor_id) a
  LEFT JOIN (SELECT vendor_id, COUNT(*) AS po_count FROM purchase_orders
             WHERE vendor_id IS NOT NULL GROUP BY vendor_id) po
    ON a.vendor_id = po.vendor_id)"""


SUMMARY_CTE = f"""summary AS (
  SELECT v.vendor_id, v.vendor_name, v.category, v.credit_tier,
    COALESCE(s.avg_days_late, CAST(0 AS DECIMAL(8,2))) AS avg_days_late,
    COALESCE(s.payment_count, 0) AS payment_count,
    COALESCE(s.dispute_rate, CAST(0 AS DECIMAL(6,4))) AS dispute_rate,
    COALESCE(s.days_since_last_payment, 999) AS days_since_last_payment,
    COALESCE({round_ratio_sql("s.po_count", "s.payment_count", 4, 8)}, CAST(0 AS DECIMAL(8,4)))
      AS po_to_payment_ratio
  FROM vendor_master v LEFT JOIN stats s ON v.vendor_id = s.vendor_id)"""

RULE_CTE = f"""rule_parts AS (
  SELECT *,
    CASE WHEN payment_count > 0 THEN
      CASE WHEN avg_days_late > 30 THEN 2 WHEN avg_days_late > 15 THEN 1 ELSE 0 END END AS lp,
    CASE WHEN payment_count > 0 THEN
      CASE WHEN dispute_rate > 0.08 THEN 2 WHEN dispute_rate > 0.04 THEN 1 ELSE 0 END END AS dp,
    CASE WHEN payment_count > 0 THEN CASE WHEN days_since_last_payment > 90 THEN 1 ELSE 0 END END AS rp,
    CASE WHEN payment_count > 0 THEN CASE WHEN credit_tier = 'C' THEN 1 ELSE 0 END END AS tp
  FROM summary),
rules AS (
  SELECT *, CAST(lp + dp + rp + tp AS INTEGER) AS rule_points,
    CASE WHEN lp + dp + rp + tp >= 4 THEN 'high' WHEN lp + dp + rp + tp >= 2 THEN 'medium'
         WHEN lp IS NOT NULL THEN 'low' END AS risk_label,
    {round_ratio_sql("(lp + dp + rp + tp)", "6", 4, 6)} AS risk_score
  FROM rule_parts)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


def base_ctes(as_of: str = "2024-09-30") -> list[str]:
    """current_payments, enriched, stats, summary and rules."""
    return [CURRENT_PAYMENTS_CTE, ENRICHED_CTE, stats_cte(as_of), SUMMARY_CTE, RULE_CTE]


FEATURES_CTE = """features AS (
  SELECT e.payment_id, e.vendor_id, COALESCE(CAST(e.amount AS DOUBLE), 0.0) AS amount,
    CAST(COALESCE(e.days_late, 0) AS INTEGER) AS days_late,
    CASE WHEN e.is_disputed THEN 1 ELSE 0 END AS is_disputed_int,
    COALESCE(e.payment_to_invoice_ratio, 1.0) AS payment_to_invoice_ratio,
    CASE WHEN e.vendor_id IS NULL OR e.amount IS NULL THEN 0.0
         ELSE (CAST(e.amount AS DOUBLE) - v.mu) / CASE WHEN v.sd IS NULL OR v.sd = 0 THEN 1.0 ELSE v.sd END
    END AS amount_zscore,
    COALESCE(dd.n, 0) AS daily_payment_count,
    e.payment_date AS src_payment_date, e.amount AS src_amount
  FROM enriched e
  LEFT JOIN (SELECT vendor_id, AVG(CAST(amount AS DOUBLE)) AS mu, STDDEV_SAMP(CAST(amount AS DOUBLE)) AS sd
             FROM enriched WHERE vendor_id IS NOT NULL GROUP BY vendor_id) v ON e.vendor_id = v.vendor_id
  LEFT JOIN (SELECT vendor_id, payment_date, COUNT(*) AS n FROM enriched
             WHERE vendor_id IS NOT NULL AND payment_date IS NOT NULL GROUP BY vendor_id, payment_date) dd
    ON e.vendor_id = dd.vendor_id AND e.payment_date = dd.payment_date)"""

RULE_SCORED_CTE = """screen AS (
  SELECT f.*, abs(amount_zscore) + daily_payment_count / 4.0 AS s FROM features f),
bounds AS (SELECT MIN(s) AS lo, MAX(s) AS hi FROM screen),
rule_scored AS (
  SELECT sc.payment_id, sc.vendor_id, sc.src_payment_date AS payment_date, sc.src_amount AS amount,
    CAST(CASE WHEN b.hi > b.lo THEN round((sc.s - b.lo) / (b.hi - b.lo), 4) ELSE 0 END AS DECIMAL(6,4))
      AS anomaly_score,
    CASE WHEN sc.daily_payment_count >= 8 THEN 'velocity_spike'
         WHEN sc.src_amount >= 50000 AND sc.src_amount % 1000 = 0 THEN 'round_number'
         ELSE 'dormant_burst' END AS anomaly_type,
    (sc.daily_payment_count >= 8 OR COALESCE(sc.src_amount >= 50000 AND sc.src_amount % 1000 = 0, FALSE)
     OR abs(sc.amount_zscore) >= 3) AS flagged
  FROM screen sc CROSS JOIN bounds b),
flags AS (
  SELECT payment_id, vendor_id, payment_date, amount, anomaly_score, anomaly_type
  FROM rule_scored WHERE flagged)"""


def flag_ctes(as_of: str = "2024-09-30") -> list[str]:
    """base CTEs plus features, rule_scored and flags."""
    return [*base_ctes(as_of), FEATURES_CTE, RULE_SCORED_CTE]
