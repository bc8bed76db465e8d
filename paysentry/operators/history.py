"""Versioned vendor attributes: what a fresh vendor master says anew."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.operators.ordering import with_position

TRACKED = ("category", "credit_tier", "is_active")


def changed_entries(vendor_master: DataFrame, vendor_history: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """A new history entry for each vendor that is new, or differs from its entry in force on the day of the run.

    The entry in force is the one with the latest start, then the largest
    id. Texts are compared exactly, and NULL equals NULL. New entries are
    numbered after the largest id there is, in the order of vendor ids.
    """
    day = run_ts.date()
    in_force = (vendor_history.where(F.col("valid_from") <= F.lit(day)).groupBy("vendor_id")
                .agg(F.max(F.struct("valid_from", "entry_id", *TRACKED)).alias("old")))
    same = F.lit(True)
    for c in TRACKED:
        same &= F.col(c).eqNullSafe(F.col(f"old.{c}"))
    new = vendor_master.select("vendor_id", *TRACKED).join(in_force, "vendor_id", "left").where(
        F.col("old").isNull() | ~same).select("vendor_id", *TRACKED)
    last = vendor_history.agg(F.max("entry_id").alias("n")).first()["n"] or 0
    return with_position(new, [F.col("vendor_id")]).select(
        (F.col("position") + last).alias("entry_id"), "vendor_id", F.lit(day).alias("valid_from"), *TRACKED,
        F.lit(run_ts).cast("timestamp_ntz").alias("recorded_at"))
