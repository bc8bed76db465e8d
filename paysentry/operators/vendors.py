"""Vendor-grain operators: payment statistics, profile, summary mart, rule scores.

Both fact tables are reduced to vendor grain before any join (aggregation
before join is part of the semantics: it avoids order x payment fan-out).
Each ``groupBy`` runs as partial + final aggregation, so a vendor holding a
large share of the payments is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DecimalType, DoubleType, StringType,
                               StructField, StructType)

from paysentry.operators.features import exact_stddev_samp
from paysentry.functions.columns import (DEFAULT_AS_OF, NO_PAYMENT_RECENCY,
                                         days_since, dispute_points,
                                         lateness_points, recency_points,
                                         round_ratio, rule_label, tier_points)

ATTRIBUTION_TYPE = ArrayType(StructType([
    StructField("feature", StringType(), True), StructField("value", DoubleType(), True)]))

STATS_COLUMNS = [
    "vendor_id", "payment_count", "avg_days_late", "dispute_rate", "avg_payment_amount",
    "stddev_payment_amount", "last_payment_date", "days_since_last_payment", "po_count",
    "po_to_payment_ratio",
]

SUMMARY_COLUMNS = [
    "vendor_id", "vendor_name", "category", "credit_tier", "avg_days_late", "payment_count",
    "dispute_rate", "days_since_last_payment", "po_to_payment_ratio", "risk_score",
    "risk_label", "anomaly_score", "shap_values", "scored_at",
]


def po_counts(purchase_orders: DataFrame) -> DataFrame:
    """Orders per non-NULL vendor_id, all statuses, repeated rows included."""
    return (purchase_orders.where(F.col("vendor_id").isNotNull())
            .groupBy("vendor_id").agg(F.count(F.lit(1)).alias("po_count")))


def payment_aggregates(enriched: DataFrame) -> DataFrame:
    """Per vendor (NULL vendor one group): counts and sums the statistics derive from."""
    return enriched.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("days_late").alias("_late_sum"),
        F.count("days_late").alias("_late_n"),
        F.count_if(F.coalesce(F.col("is_disputed"), F.lit(False))).alias("_disputed"),
        F.avg("amount").cast("double").alias("_amount_avg"),
        exact_stddev_samp(F.col("amount")).alias("_amount_sd"),
        F.max("payment_date").alias("last_payment_date"),
    )


def vendor_payment_stats(enriched: DataFrame, purchase_orders: DataFrame,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-vendor payment statistics used by the rule and both models.

    Means and rates are exact ratios of integers rounded half away from zero:
    avg_days_late to 2 decimals (0 when no lateness is known), dispute_rate to
    4 (a NULL flag is not disputed). The amount deviation is the sample one,
    0 below two amounts. Recency is 999 without a dated payment. po_count
    joins on equal vendor_id, so the NULL group has 0 orders.
    """
    agg = payment_aggregates(enriched)
    po = po_counts(purchase_orders)
    j = agg.join(po, "vendor_id", "left")
    return j.select(
        "vendor_id",
        "payment_count",
        F.coalesce(round_ratio(F.col("_late_sum"), F.col("_late_n"), 2, 8),
                   F.lit(0).cast(DecimalType(8, 2))).alias("avg_days_late"),
        round_ratio(F.col("_disputed"), F.col("payment_count"), 4, 6).alias("dispute_rate"),
        F.coalesce(F.col("_amount_avg"), F.lit(0.0)).alias("avg_payment_amount"),
        F.coalesce(F.col("_amount_sd"), F.lit(0.0)).alias("stddev_payment_amount"),
        "last_payment_date",
        F.coalesce(days_since(F.col("last_payment_date"), as_of),
                   F.lit(NO_PAYMENT_RECENCY)).cast("int").alias("days_since_last_payment"),
        F.coalesce(F.col("po_count"), F.lit(0)).cast("long").alias("po_count"),
        (F.coalesce(F.col("po_count"), F.lit(0)).cast("double")
         / F.col("payment_count").cast("double")).alias("po_to_payment_ratio"),
    )


def vendor_profile(stats: DataFrame, vendor_master: DataFrame) -> DataFrame:
    """Paid vendors' statistics plus credit tier and category (NULL when unmatched)."""
    vm = vendor_master.select(F.col("vendor_id").alias("_vid"), "credit_tier", "category")
    j = stats.join(vm, stats["vendor_id"] == vm["_vid"], "left")
    return j.select("vendor_id", "payment_count", "avg_days_late", "dispute_rate",
                    "stddev_payment_amount", "days_since_last_payment", "po_to_payment_ratio",
                    "credit_tier", "category")


def vendor_summary(vendor_master: DataFrame, stats: DataFrame) -> DataFrame:
    """Every vendor with its five statistics and empty model columns.

    A vendor without payments gets 0.00 lateness, 0 payments, 0.0000 dispute
    rate, recency 999 and ratio 0. The ratio is rounded to 4 decimals.
    """
    s = stats.select(
        F.col("vendor_id").alias("_sid"), F.col("avg_days_late").alias("_late"),
        F.col("payment_count").alias("_n"), F.col("dispute_rate").alias("_dr"),
        F.col("days_since_last_payment").alias("_rec"),
        round_ratio(F.col("po_count"), F.col("payment_count"), 4, 8).alias("_ratio"))
    j = vendor_master.join(s, vendor_master["vendor_id"] == s["_sid"], "left")
    return j.select(
        "vendor_id", "vendor_name", "category", "credit_tier",
        F.coalesce("_late", F.lit(0).cast(DecimalType(8, 2))).alias("avg_days_late"),
        F.coalesce("_n", F.lit(0).cast("long")).alias("payment_count"),
        F.coalesce("_dr", F.lit(0).cast(DecimalType(6, 4))).alias("dispute_rate"),
        F.coalesce("_rec", F.lit(NO_PAYMENT_RECENCY)).cast("int").alias("days_since_last_payment"),
        F.coalesce("_ratio", F.lit(0).cast(DecimalType(8, 4))).alias("po_to_payment_ratio"),
        F.lit(None).cast(DecimalType(6, 4)).alias("risk_score"),
        F.lit(None).cast("string").alias("risk_label"),
        F.lit(None).cast(DecimalType(6, 4)).alias("anomaly_score"),
        F.lit(None).cast(ATTRIBUTION_TYPE).alias("shap_values"),
        F.lit(None).cast("timestamp_ntz").alias("scored_at"),
    )


def rule_scores(vendor_master: DataFrame, stats: DataFrame, with_components: bool = False) -> DataFrame:
    """Label every vendor by the business risk rule, with a stand-in score.

    Points on the rounded statistics: lateness > 30 -> 2, > 15 -> 1; dispute
    rate > 0.08 -> 2, > 0.04 -> 1; recency > 90 -> 1; tier exactly C -> 1.
    4+ points is high, 2-3 medium, else low; score = points / 6 to 4 decimals.
    Vendors without current payments get NULL points, label and score.
    """
    summary = vendor_summary(vendor_master, stats)
    has = F.col("payment_count") > 0
    lp = F.when(has, lateness_points(F.col("avg_days_late")))
    dp = F.when(has, dispute_points(F.col("dispute_rate")))
    rp = F.when(has, recency_points(F.col("days_since_last_payment")))
    tp = F.when(has, tier_points(F.col("credit_tier")))
    scored = summary.select(
        "vendor_id", "vendor_name", "category", "credit_tier", "payment_count",
        "avg_days_late", "dispute_rate", "days_since_last_payment", "po_to_payment_ratio",
        lp.alias("lateness_points"), dp.alias("dispute_points"),
        rp.alias("recency_points"), tp.alias("tier_points"))
    points = (F.col("lateness_points") + F.col("dispute_points") + F.col("recency_points")
              + F.col("tier_points")).cast("int")
    out = scored.withColumn("rule_points", points).select(
        "*", rule_label(F.col("rule_points")).alias("risk_label"),
        round_ratio(F.col("rule_points"), F.lit(6), 4, 6).alias("risk_score"))
    cols = ["vendor_id", "vendor_name", "category", "credit_tier", "payment_count",
            "avg_days_late", "dispute_rate", "days_since_last_payment", "rule_points",
            "risk_label", "risk_score"]
    if with_components:
        cols += ["po_to_payment_ratio", "lateness_points", "dispute_points",
                 "recency_points", "tier_points"]
    return out.select(*cols)


def apply_scores(summary: DataFrame, scores: DataFrame) -> DataFrame:
    """Keyed update: matched vendors take the new score columns, others stay.

    ``scores`` has vendor_id plus any of risk_score, risk_label,
    anomaly_score, shap_values and scored_at. Written as a left join, so the
    row count and vendor set never change and re-applying is idempotent.
    """
    upd = [c for c in scores.columns if c != "vendor_id"]
    s = scores.select(F.col("vendor_id").alias("_uid"), F.lit(True).alias("_hit"),
                      *[F.col(c).alias(f"_u_{c}") for c in upd])
    j = summary.join(s, summary["vendor_id"] == s["_uid"], "left")
    out = []
    for c in SUMMARY_COLUMNS:
        if c in upd:
            out.append(F.when(F.col("_hit"), F.col(f"_u_{c}"))
                       .otherwise(F.col(c)).cast(summary.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)
