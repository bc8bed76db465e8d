"""Payment screening by transparent rules, and the reports over flag tables.

Flag tables have the columns payment_id, vendor_id, payment_date, amount,
anomaly_score DECIMAL(6,4) and anomaly_type; they come from the rule screen
here or from the isolation forest, and every report below accepts either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paysentry.functions.columns import (ANOMALY_TYPES, anomaly_type,
                                         is_round_amount, round_half_away)
from paysentry.operators.ordering import with_position

FLAG_COLUMNS = ["payment_id", "vendor_id", "payment_date", "amount", "anomaly_score", "anomaly_type"]


def min_max_normalise(df: DataFrame, col: str, out: str, scale: int = 4) -> DataFrame:
    """(x - min) / (max - min) over the whole frame, 0 when max equals min.

    The bounds are one aggregated row, broadcast back (never a window over
    the whole frame).
    """
    b = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    j = df.crossJoin(F.broadcast(b))
    rng = F.col("_hi") - F.col("_lo")
    norm = F.when(rng > 0, (F.col(col) - F.col("_lo")) / rng).otherwise(F.lit(0.0))
    return j.withColumn(out, round_half_away(norm, scale, scale + 2)).drop("_lo", "_hi")


def rule_scored_payments(features: DataFrame) -> DataFrame:
    """Every payment with the stand-in anomaly score and its rule verdict.

    ``features`` is ``payment_features(enriched, carry=("payment_date",
    "amount"))``. s = |amount_zscore| + daily_payment_count / 4, min-max
    normalised over all rows. Flagged when the day count is 8 or more, the
    amount is round (>= 50,000 and a multiple of 1,000) or |z| >= 3.
    """
    f = features.select("payment_id", "vendor_id", "amount_zscore", "daily_payment_count",
                        F.col("src_payment_date").alias("payment_date"),
                        F.col("src_amount").alias("_amount"),
                        (F.abs("amount_zscore") + F.col("daily_payment_count") / 4.0).alias("_s"))
    scored = min_max_normalise(f, "_s", "anomaly_score")
    rnd = is_round_amount(F.col("_amount"))
    flagged = (F.col("daily_payment_count") >= 8) | rnd | (F.abs("amount_zscore") >= 3)
    return scored.select(
        "payment_id", "vendor_id", "payment_date", F.col("_amount").alias("amount"),
        "anomaly_score",
        anomaly_type(F.col("daily_payment_count"), F.col("_amount")).alias("anomaly_type"),
        flagged.alias("flagged"))


def rule_flags(scored: DataFrame) -> DataFrame:
    """The flagged rows of ``rule_scored_payments`` in the flag-table layout."""
    return scored.where("flagged").select(*FLAG_COLUMNS)


def worst_anomaly(vendor_master: DataFrame, scored_payments: DataFrame) -> DataFrame:
    """Each vendor's highest anomaly score over all its payments, 0 when none."""
    w = (scored_payments.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id")
         .agg(F.max("anomaly_score").alias("_w")).withColumnRenamed("vendor_id", "_vid"))
    j = vendor_master.select("vendor_id").join(w, F.col("vendor_id") == F.col("_vid"), "left")
    return j.select("vendor_id", F.coalesce("_w", F.lit(0)).cast(DecimalType(6, 4))
                    .alias("worst_anomaly_score"))


# ------------------------------------------------------------------ reports

def anomaly_type_counts(flags: DataFrame) -> DataFrame:
    """Flags per type, ranked by count descending, ties by type ascending."""
    c = flags.where(F.col("anomaly_type").isNotNull()).groupBy("anomaly_type").agg(
        F.count(F.lit(1)).alias("n_flags"))
    r = with_position(c, [F.desc("n_flags"), F.asc("anomaly_type")], "rank")
    return r.select("anomaly_type", "n_flags", F.col("rank").cast("int").alias("rank"))


def anomaly_kpis(flags: DataFrame) -> DataFrame:
    """One row: total flags and the count of each type (0 when absent)."""
    return flags.agg(F.count(F.lit(1)).alias("total_flags"),
                     *[F.count_if(F.col("anomaly_type") == t).alias(t) for t in ANOMALY_TYPES])


def daily_flag_counts(flags: DataFrame) -> DataFrame:
    """Flags per non-NULL payment date; dates without flags are absent."""
    return (flags.where(F.col("payment_date").isNotNull()).groupBy("payment_date")
            .agg(F.count(F.lit(1)).alias("n_flags")))


def vendor_flag_counts(vendor_master: DataFrame, flags: DataFrame) -> DataFrame:
    """Per vendor master row: flags and flags of each type, 0 when none."""
    c = flags.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("anomaly_type") == t).alias(f"_{t}") for t in ANOMALY_TYPES]
    ).withColumnRenamed("vendor_id", "_vid")
    j = vendor_master.select("vendor_id").join(c, F.col("vendor_id") == F.col("_vid"), "left")
    return j.select("vendor_id", F.coalesce("_n", F.lit(0)).cast("long").alias("n_flags"),
                    *[F.coalesce(f"_{t}", F.lit(0)).cast("long").alias(t) for t in ANOMALY_TYPES])


def flags_with_vendor(flags: DataFrame, vendor_master: DataFrame) -> DataFrame:
    """Flags with the vendor's name (NULL when unmatched)."""
    vm = vendor_master.select(F.col("vendor_id").alias("_vid"), "vendor_name")
    j = flags.join(vm, flags["vendor_id"] == vm["_vid"], "left")
    return j.select("payment_id", "vendor_id", "vendor_name", "payment_date", "amount",
                    "anomaly_score", "anomaly_type")


def flags_by_score(flags: DataFrame) -> DataFrame:
    """Flags by anomaly score descending, NULLs first, ties by payment_id; 1-based rank."""
    base = flags.select("payment_id", "vendor_id", "anomaly_score", "anomaly_type")
    return with_position(base, [F.desc_nulls_first("anomaly_score"), F.asc("payment_id")], "rank")


def flags_of_type(flags: DataFrame, types=tuple(ANOMALY_TYPES)) -> DataFrame:
    """Flags whose type is exactly one of ``types``; an empty list gives no rows."""
    types = list(types)
    if not types:
        return flags.select(*FLAG_COLUMNS).limit(0)
    return flags.where(F.col("anomaly_type").isin(types)).select(*FLAG_COLUMNS)


def distinct_anomaly_types(flags: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL anomaly types."""
    return flags.where(F.col("anomaly_type").isNotNull()).select("anomaly_type").distinct().orderBy("anomaly_type")
