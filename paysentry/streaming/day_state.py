"""Numbering each vendor's payments of a day while their lines land.

Two tables grow with the stream, one folder per batch, which a replay
overwrites. ``payments`` has the first line of each payment; a line that
arrives late but stands earlier adds a row, and the smallest row counts.
``places`` has the places of all payments of the vendor-days that a batch has
changed; a payment's latest answer counts. Nothing is dropped for lateness, so
the final places depend neither on the order of arrival nor on the batches.
All steps are Spark aggregations, joins and windows, none calls Python for each
payment. A batch after the first also reads the payments kept so far.

Progress is kept in the checkpoint of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.operators.payments import parse_payment_lines
from paysentry.sources import snapshots

#: Where a line stands among all others.
ORDER = ["received_at", "file_name", "line_no"]
LINE = [*ORDER, "vendor_id", "payment_date", "amount"]
PLACE = ("payment_id string, vendor_id string, payment_date date, received_at timestamp_ntz, amount decimal(12,2), place long, "
         "day_amount decimal(22,2)")


def first_lines(lines: DataFrame) -> DataFrame:
    """The first line of each payment."""
    return lines.groupBy("payment_id").agg(F.min(F.struct(*LINE)).alias("first")).select("payment_id", "first.*")


def moved_payments(lines: DataFrame, kept: DataFrame) -> DataFrame:
    """First lines that are new or stand before the one kept, with the vendor and day that the payment leaves."""
    old = kept.select(F.col("payment_id").alias("_id"), F.struct(*ORDER).alias("_old"), F.col("vendor_id").alias("left_vendor"),
                      F.col("payment_date").alias("left_date"))
    joined = first_lines(lines).join(old, F.col("payment_id") == F.col("_id"), "left")
    return joined.where(F.col("_id").isNull() | (F.struct(*ORDER) < F.col("_old"))).drop("_id", "_old")


def day_places(payments: DataFrame) -> DataFrame:
    """Each payment's place in its vendor's day and the day's amount up to it."""
    day = Window.partitionBy("vendor_id", "payment_date").orderBy(*ORDER, "payment_id")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return payments.select("payment_id", "vendor_id", "payment_date", "received_at", "amount",
                           F.row_number().over(day).cast("long").alias("place"), F.sum("amount").over(so_far).alias("day_amount"))


def follow_day_places(lines: DataFrame, state_dir: str, available_now: bool = True):
    """Start writing places to ``state_dir``; a restart goes on where the last run ended."""
    spark, kept_dir = lines.sparkSession, f"{state_dir}/payments"

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = parse_payment_lines(batch).where("error is null and vendor_id is not null and payment_date is not null")
        goes_on = any(int(b) < batch_id for b in snapshots.partition_values(spark, kept_dir, "batch_id"))
        if goes_on:
            # The batch belongs to the stream's own session, so it meets the kept payments there.
            kept = batch.sparkSession.read.parquet(kept_dir).where(F.col("batch_id") < batch_id)
            moved = moved_payments(valid, first_lines(kept))
        else:
            moved = first_lines(valid).withColumns({"left_vendor": F.lit(None).cast("string"), "left_date": F.lit(None).cast("date")})
        moved.write.mode("overwrite").parquet(f"{kept_dir}/batch_id={batch_id}")
        payments = moved = spark.read.parquet(f"{kept_dir}/batch_id={batch_id}")
        if goes_on:
            days = moved.select("vendor_id", "payment_date").union(moved.select("left_vendor", "left_date"))
            known = spark.read.parquet(kept_dir).where(F.col("batch_id") <= batch_id)
            payments = first_lines(known).join(days, ["vendor_id", "payment_date"], "left_semi")
        day_places(payments).write.mode("overwrite").parquet(f"{state_dir}/places/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{state_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_places(places: DataFrame, hold_from: int = 8) -> DataFrame:
    """Each payment's place by its latest answer; ``hold`` marks those from place ``hold_from`` on."""
    rest = [c for c in places.columns if c not in ("payment_id", "batch_id")]
    latest = places.groupBy("payment_id").agg(F.max_by(F.struct(*rest), "batch_id").alias("p")).select("payment_id", "p.*")
    return latest.withColumn("hold", F.col("place") >= hold_from)
