"""How late a vendor's invoice will be paid, from how late its earlier ones were.

The model is a table: how many paid invoices of each vendor were how many
days late, and the same over all vendors (vendor_id NULL). An open invoice is
compared only with those that were also unpaid as long after, or before, the
due date: near that date, early payers no longer count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_lateness(paid: DataFrame) -> DataFrame:
    """Count paid invoices (columns vendor_id, days_late) by vendor and days; rows without days are left out."""
    by_vendor = paid.where("days_late is not null").groupBy("vendor_id", "days_late").agg(F.count(F.lit(1)).alias("n"))
    overall = by_vendor.groupBy("days_late").agg(F.sum("n").alias("n"))
    return by_vendor.where("vendor_id is not null").unionByName(overall.withColumn("vendor_id", F.lit(None).cast("string")))


def forecast_lateness(open_invoices: DataFrame, model: DataFrame, prior: float = 2.0) -> DataFrame:
    """Add ``expected_days_late`` to invoices unpaid ``overdue`` days after their due date (negative before it).

    The median of the vendor's comparable invoices, drawn towards that of all
    vendors as if this had the weight of ``prior`` invoices. Where no invoice
    was ever paid as late, the next day is expected. Medians are taken once
    for each vendor and number of days, not for each invoice.
    """
    cases = open_invoices.select("vendor_id", "overdue").distinct()
    cases = cases.union(cases.withColumn("vendor_id", F.lit(None).cast("string"))).distinct()
    known = model.select(F.col("vendor_id").alias("_of"), "days_late", "n")
    medians = cases.join(known, F.col("vendor_id").eqNullSafe(F.col("_of")) & (F.col("days_late") > F.col("overdue"))).groupBy(
        "vendor_id", "overdue").agg(F.percentile("days_late", 0.5, F.col("n")).alias("median"), F.sum("n").alias("n"))
    own = medians.where("vendor_id is not null").select("vendor_id", "overdue", F.col("median").alias("_own"), F.col("n").alias("_n"))
    general = medians.where("vendor_id is null").select("overdue", F.col("median").alias("_general"))
    weighted = (F.col("_own") * F.col("_n") + F.col("_general") * prior) / (F.col("_n") + prior)
    return (open_invoices.join(own, ["vendor_id", "overdue"], "left").join(general, "overdue", "left")
            .withColumn("expected_days_late", F.coalesce(weighted, "_general", (F.col("overdue") + 1).cast("double")))
            .select(*open_invoices.columns, "expected_days_late"))
