"""Planting labelled fraud patterns into existing invoices, to evaluate a detector.

Three patterns: velocity spikes (a vendor pays up to 12 invoices on one
day), round amounts (multiples of 1,000 paid just after the due date) and
bursts (a vendor pays five invoices within three days). Every choice is a
seeded hash of the keys, so results depend only on the seed and the data,
never on partitioning.

Scale: picking k vendors or invoices is a hash-ordered ``limit`` (a
per-partition top-k, then a merge); the k picked vendors are broadcast;
choosing up to n invoices per vendor is a ``row_number() <= n`` filter,
which Spark runs with a map-side group limit, so a vendor owning a large
share of invoices never ships all of them to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.window import Window

from paysentry.functions.columns import lit_date, seeded_unit

PLANTED_COLUMNS = ["payment_id", "invoice_id", "vendor_id", "payment_date", "amount",
                   "is_disputed", "planted_pattern"]


def payable_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices that can be paid: status paid or overdue, with a vendor."""
    return invoices.where(F.col("status").isin("paid", "overdue") & F.col("vendor_id").isNotNull())


def _day_in(seed: int, salt: str, key, start: dt.date, end: dt.date):
    span = (end - start).days + 1
    return F.date_add(lit_date(start), F.pmod(seeded_unit(seed, salt, key), F.lit(span)).cast("int"))


def _vendor_pattern(invoices: DataFrame, k: int, min_invoices: int, per_vendor: int, start: dt.date,
                    end: dt.date, seed: int, salt: str) -> DataFrame:
    """Pick k vendors, keep those with enough payable invoices, choose their invoices."""
    pay = payable_invoices(invoices)
    vendors = pay.select("vendor_id").distinct()
    picked = (vendors.withColumn("_h", seeded_unit(seed, f"{salt}-vendor", F.col("vendor_id")))
              .orderBy("_h", "vendor_id").limit(k).select("vendor_id"))
    mine = pay.join(F.broadcast(picked), "vendor_id", "left_semi")
    counts = mine.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_invoices)
    kept = mine.join(F.broadcast(counts.select("vendor_id")), "vendor_id", "left_semi")
    w = Window.partitionBy("vendor_id").orderBy("_ih", "invoice_id")
    chosen = (kept.withColumn("_ih", seeded_unit(seed, f"{salt}-invoice", F.col("invoice_id")))
              .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_vendor))
    return chosen.withColumn("_day", _day_in(seed, f"{salt}-day", F.col("vendor_id"), start, end))


def inject_velocity_spike(invoices: DataFrame, k: int = 15, start=dt.date(2023, 6, 1),
                          end=dt.date(2024, 3, 31), seed: int = 42) -> DataFrame:
    """k vendors (with at least 10 payable invoices) each pay up to 12 invoices on one day."""
    c = _vendor_pattern(invoices, k, 10, 12, start, end, seed, "spike")
    return c.select(F.concat(F.lit("SPK-"), "invoice_id").alias("payment_id"), "invoice_id", "vendor_id",
                    F.col("_day").alias("payment_date"), F.col("amount").cast(DecimalType(12, 2)).alias("amount"),
                    F.lit(False).alias("is_disputed"), F.lit("velocity_spike").alias("planted_pattern"))


def inject_burst(invoices: DataFrame, k: int = 20, start=dt.date(2024, 1, 1), end=dt.date(2024, 5, 31),
                 seed: int = 42) -> DataFrame:
    """k vendors (with at least 5 payable invoices) each pay 5 invoices within three days."""
    c = _vendor_pattern(invoices, k, 5, 5, start, end, seed, "burst")
    offset = F.pmod(seeded_unit(seed, "burst-offset", F.col("invoice_id")), F.lit(3)).cast("int")
    return c.select(F.concat(F.lit("BST-"), "invoice_id").alias("payment_id"), "invoice_id", "vendor_id",
                    F.date_add("_day", offset).alias("payment_date"),
                    F.col("amount").cast(DecimalType(12, 2)).alias("amount"),
                    F.lit(False).alias("is_disputed"), F.lit("dormant_burst").alias("planted_pattern"))


def inject_round_number(invoices: DataFrame, k: int = 180, seed: int = 42) -> DataFrame:
    """k payable invoices each get one payment of 50,000-500,000 in whole thousands,
    0-5 days after the due date."""
    pay = payable_invoices(invoices).where(F.col("due_date").isNotNull())
    picked = (pay.withColumn("_h", seeded_unit(seed, "round-invoice", F.col("invoice_id")))
              .orderBy("_h", "invoice_id").limit(k))
    thousands = F.lit(50) + F.pmod(seeded_unit(seed, "round-amount", F.col("invoice_id")), F.lit(451))
    offset = F.pmod(seeded_unit(seed, "round-offset", F.col("invoice_id")), F.lit(6)).cast("int")
    return picked.select(F.concat(F.lit("RND-"), "invoice_id").alias("payment_id"), "invoice_id", "vendor_id",
                         F.date_add("due_date", offset).alias("payment_date"),
                         (thousands * 1000).cast(DecimalType(12, 2)).alias("amount"),
                         F.lit(False).alias("is_disputed"), F.lit("round_number").alias("planted_pattern"))


def union_planted(current: DataFrame, *planted: DataFrame) -> DataFrame:
    """Ordinary payments (pattern NULL) followed by planted ones; nothing deduplicated."""
    base = current.select(*PLANTED_COLUMNS[:-1], F.lit(None).cast("string").alias("planted_pattern"))
    for p in planted:
        base = base.unionByName(p.select(*PLANTED_COLUMNS))
    return base
