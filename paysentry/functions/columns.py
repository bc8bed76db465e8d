"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Risk-model features, in model order.
VENDOR_FEATURES = [
    "avg_days_late", "payment_count", "dispute_rate", "days_since_last_payment",
    "po_to_payment_ratio", "stddev_payment_amount", "credit_tier_encoded", "category_encoded",
]

# Display names of the risk-model features, in the same order.
FEATURE_LABELS = {
    "avg_days_late": "Avg Days Late",
    "payment_count": "Payment Count",
    "dispute_rate": "Dispute Rate",
    "days_since_last_payment": "Days Since Last Payment",
    "po_to_payment_ratio": "PO to Payment Ratio",
    "stddev_payment_amount": "Std Dev Payment Amount",
    "credit_tier_encoded": "Credit Tier",
    "category_encoded": "Category",
}

# Anomaly-model features, in model order.
PAYMENT_FEATURES = [
    "amount", "days_late", "is_disputed_int", "payment_to_invoice_ratio",
    "amount_zscore", "daily_payment_count",
]

RISK_LABELS = ["low", "medium", "high"]
ANOMALY_TYPES = ["velocity_spike", "round_number", "dormant_burst"]

# Credit tier codes; any other value, NULL included, takes the middle code.
CREDIT_TIER_CODES = {"A": 0, "B": 1, "C": 2}
CREDIT_TIER_DEFAULT = 1

DEFAULT_AS_OF = dt.date(2024, 9, 30)
DEFAULT_AS_OF_TS = dt.datetime(2024, 9, 30, 6, 0, 0)
NO_PAYMENT_RECENCY = 999


def lit_date(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d)).cast("date")


def lit_ts(ts: dt.datetime | str) -> Column:
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    return F.lit(ts).cast("timestamp_ntz")


def days_late(payment_date: Column, due_date: Column) -> Column:
    """Payment date minus due date in whole days; NULL if either is NULL."""
    return F.datediff(payment_date, due_date).cast("int")


def safe_ratio(numer: Column, denom: Column) -> Column:
    """numer / denom as a double, NULL when the divisor is 0 or NULL."""
    d = denom.cast("double")
    return F.when(d != 0, numer.cast("double") / d)


def days_since(d: Column, as_of) -> Column:
    """Whole days from ``d`` to ``as_of``."""
    return F.datediff(lit_date(as_of) if not isinstance(as_of, Column) else as_of, d).cast("int")


def round_ratio(numer: Column, denom: Column, scale: int, precision: int = 18) -> Column:
    """Exact ``numer / denom`` for integers, rounded half away from zero.

    Uses integer arithmetic so the result never depends on a binary double:
    41/40 gives 1.03, not the 1.02 a double would round to. NULL when the
    divisor is 0 or NULL.
    """
    n = numer.cast("long")
    d = denom.cast("long")
    q = F.call_function("div", F.abs(n) * F.lit(2 * 10 ** scale) + d, d * 2)
    signed = F.when(n < 0, -q).otherwise(q).cast(DecimalType(38, 0))
    step = F.lit(Decimal(1).scaleb(-scale)).cast(DecimalType(scale + 1, scale))
    return F.when(d > 0, (signed * step).cast(DecimalType(precision, scale)))


def exact_int_div_round(numer: Column, denom: Column, scale: int, precision: int = 18) -> Column:
    """Alias kept for readability where the inputs are counts."""
    return round_ratio(numer, denom, scale, precision)


def round_half_away(x: Column, scale: int, precision: int = 18) -> Column:
    """Round a double half away from zero to a fixed-scale decimal."""
    return F.round(x.cast("double"), scale).cast(DecimalType(precision, scale))


def encode_credit_tier(tier: Column) -> Column:
    """A -> 0, B -> 1, C -> 2; anything else, NULL included, -> 1."""
    expr = F.when(tier == "A", 0).when(tier == "B", 1).when(tier == "C", 2)
    return expr.otherwise(CREDIT_TIER_DEFAULT).cast("int")


def lateness_points(avg_days_late: Column) -> Column:
    return F.when(avg_days_late > 30, 2).when(avg_days_late > 15, 1).otherwise(0)


def dispute_points(dispute_rate: Column) -> Column:
    return F.when(dispute_rate > F.lit(Decimal("0.08")), 2).when(
        dispute_rate > F.lit(Decimal("0.04")), 1).otherwise(0)


def recency_points(days_since_last: Column) -> Column:
    return F.when(days_since_last > 90, 1).otherwise(0)


def tier_points(credit_tier: Column) -> Column:
    return F.when(F.coalesce(credit_tier == "C", F.lit(False)), 1).otherwise(0)


def rule_label(points: Column) -> Column:
    """high for 4 or more points, medium for 2 or 3, else low; NULL stays NULL."""
    return F.when(points >= 4, "high").when(points >= 2, "medium").when(points.isNotNull(), "low")


def is_round_amount(amount: Column) -> Column:
    """At least 50,000 and a whole multiple of 1,000 (exact decimal test)."""
    a = amount.cast(DecimalType(14, 2))
    return F.coalesce((a >= 50000) & ((a % 1000) == 0), F.lit(False))


def anomaly_type(daily_payment_count: Column, amount: Column) -> Column:
    """First match: velocity spike, round number, otherwise dormant burst."""
    return (F.when(F.coalesce(daily_payment_count >= 8, F.lit(False)), "velocity_spike")
            .when(is_round_amount(amount), "round_number")
            .otherwise("dormant_burst"))


def seeded_hash(seed: int, *cols: Column) -> Column:
    """A portable 64-bit hash of a seed and keys; independent of partitioning."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def seeded_unit(seed: int, salt: str, *cols: Column) -> Column:
    """A non-negative hash of seed, salt and keys, as a long in [0, 2^62)."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols), F.lit(1 << 62))
