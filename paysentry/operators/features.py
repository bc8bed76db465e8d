"""Model features: six per payment for the anomaly model, eight per vendor for risk.

The payment features need per-vendor and per-vendor-day figures. Instead of
windows partitioned by vendor (which would put a hot vendor's payments in a
single task), they are aggregated with ``groupBy`` (partial aggregation) and
joined back; the aggregated side is one row per vendor, so adaptive
execution broadcasts it when its measured size is small and otherwise uses a
sort-merge join whose skewed partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.functions.columns import PAYMENT_FEATURES, encode_credit_tier


def exact_stddev_samp(x):
    """Sample deviation that is exactly 0 when every value is equal."""
    d = x.cast("double")
    return F.when(F.max(x) == F.min(x), F.lit(0.0)).otherwise(F.stddev_samp(d))


def payment_features(enriched: DataFrame, carry: tuple[str, ...] = (), peers: DataFrame | None = None) -> DataFrame:
    """The six anomaly features per enriched payment.

    amount as double with NULL as 0; days_late with NULL as 0; is_disputed as 0/1;
    payment_to_invoice_ratio with NULL as 1.0; amount_zscore against the
    vendor's mean and sample deviation (deviation 1 when 0 or NULL; 0 for a
    NULL vendor or amount); daily_payment_count of the same vendor and date
    (0 when either is NULL). ``carry`` names enriched columns to pass through
    (prefixed ``src_``) so later steps need no second payment-grain join.
    ``peers`` are the payments that the vendors' amounts and daily counts are
    taken over, when ``enriched`` has only some of them.
    """
    peers = enriched if peers is None else peers
    # amount - sum / n is taken as (amount * n - sum) / n, whose numerator is exact in
    # decimal: no rounded mean, and identical amounts give a z-score of exactly 0.
    by_vendor = (peers.where(F.col("vendor_id").isNotNull())
                 .groupBy("vendor_id")
                 .agg(F.sum("amount").alias("_sum"), F.count("amount").alias("_n"),
                      exact_stddev_samp(F.col("amount")).alias("_sd"))
                 .withColumnRenamed("vendor_id", "_v1"))
    by_day = (peers.where(F.col("vendor_id").isNotNull() & F.col("payment_date").isNotNull())
              .groupBy("vendor_id", "payment_date").agg(F.count(F.lit(1)).alias("_daily"))
              .withColumnRenamed("vendor_id", "_v2").withColumnRenamed("payment_date", "_d2"))
    # the day's count first: it is small to carry through the other join's shuffle, the vendor's sums are not
    j = (enriched
         .join(by_day, (F.col("vendor_id") == F.col("_v2")) & (F.col("payment_date") == F.col("_d2")), "left")
         .join(by_vendor, F.col("vendor_id") == F.col("_v1"), "left"))
    sd = F.when(F.col("_sd").isNull() | (F.col("_sd") == 0), F.lit(1.0)).otherwise(F.col("_sd"))
    z = F.when(F.col("vendor_id").isNull() | F.col("amount").isNull(), F.lit(0.0)).otherwise(
        (F.col("amount") * F.col("_n") - F.col("_sum")).cast("double") / F.col("_n") / sd)
    return j.select(
        "payment_id", "vendor_id",
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("amount"),
        F.coalesce(F.col("days_late"), F.lit(0)).cast("int").alias("days_late"),
        F.when(F.col("is_disputed"), 1).otherwise(0).cast("int").alias("is_disputed_int"),
        F.coalesce(F.col("payment_to_invoice_ratio"), F.lit(1.0)).alias("payment_to_invoice_ratio"),
        z.alias("amount_zscore"),
        F.coalesce(F.col("_daily"), F.lit(0)).cast("long").alias("daily_payment_count"),
        *[F.col(c).alias(f"src_{c}") for c in carry],
    )


def feature_moments(features: DataFrame, cols=PAYMENT_FEATURES) -> DataFrame:
    """One row: mean and population deviation of each feature (NULL read as 0)."""
    aggs = []
    for c in cols:
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__sd")]
    return features.agg(*aggs)


def standardize(features: DataFrame, moments: DataFrame, cols=PAYMENT_FEATURES,
                keep=("payment_id",)) -> DataFrame:
    """Centre each feature and divide by its population deviation (1 when 0).

    ``moments`` is the one-row output of ``feature_moments``; it is joined
    as a broadcast of exactly one row.
    """
    j = features.crossJoin(F.broadcast(moments))
    out = [F.col(k) for k in keep]
    for c in cols:
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        sd = F.col(f"{c}__sd")
        sd = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        out.append(((x - F.col(f"{c}__mean")) / sd).alias(c))
    return j.select(*out)


def category_code_map(profile: DataFrame) -> DataFrame:
    """Zero-based code of each distinct non-NULL category in code-point order.

    Codes are positions in the sorted distinct list (a distributed sort), so
    no step gathers vendor rows in one task.
    """
    from paysentry.operators.ordering import with_position

    cats = (profile.where(F.col("vendor_id").isNotNull() & F.col("category").isNotNull())
            .select("category").distinct())
    pos = with_position(cats, [F.asc("category")], "_pos")
    return pos.select("category", (F.col("_pos") - 1).cast("int").alias("code"))


def vendor_features(profile: DataFrame, code_map: DataFrame, keep: tuple[str, ...] = ("vendor_id",)) -> DataFrame:
    """The eight risk-model features per paid vendor, in model order, after the columns to ``keep``.

    A NULL or unmapped category takes code 0; the tier code follows
    ``encode_credit_tier``.
    """
    p = profile.where(F.col("vendor_id").isNotNull())
    j = p.join(code_map.withColumnRenamed("category", "_cat"), F.col("category") == F.col("_cat"), "left")
    return j.select(
        *keep,
        F.col("avg_days_late").cast("double").alias("avg_days_late"),
        "payment_count",
        F.col("dispute_rate").cast("double").alias("dispute_rate"),
        "days_since_last_payment",
        "po_to_payment_ratio",
        "stddev_payment_amount",
        encode_credit_tier(F.col("credit_tier")).alias("credit_tier_encoded"),
        F.coalesce(F.col("code"), F.lit(0)).cast("int").alias("category_encoded"),
    )


def balanced_weights(labelled: DataFrame, label_col: str = "risk_label") -> DataFrame:
    """Row weight n / (k x n_label) for rows with a non-NULL label.

    The per-label counts are one row per label (at most three) and are
    broadcast back.
    """
    rows = labelled.where(F.col(label_col).isNotNull())
    counts = rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n_label"))
    totals = counts.agg(F.sum("_n_label").alias("_n"), F.count(F.lit(1)).alias("_k"))
    w = counts.crossJoin(totals).select(
        label_col, (F.col("_n").cast("double") / (F.col("_k") * F.col("_n_label"))).alias("weight"))
    return rows.join(F.broadcast(w), label_col, "inner")
