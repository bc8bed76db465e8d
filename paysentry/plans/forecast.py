"""Forecasting when open invoices will be paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.models.lateness import fit_lateness, forecast_lateness
from paysentry.plans.anomaly import model_dir, record_fit
from paysentry.plans.core import context
from paysentry.session import new_run_dir
from paysentry.sources import snapshots


def with_first_payment(invoices: DataFrame, current: DataFrame) -> DataFrame:
    """Invoices with the day of their first payment, ``paid_on`` (NULL if unpaid), and ``days_late``."""
    first = current.where("invoice_id is not null").groupBy("invoice_id").agg(F.min("payment_date").alias("paid_on"))
    return (invoices.select("invoice_id", "vendor_id", "amount", "invoice_date", "due_date").join(first, "invoice_id", "left")
            .withColumn("days_late", F.datediff("paid_on", "due_date")))


def held_back_errors(paid: DataFrame, prior: float) -> dict[str, float]:
    """Mean absolute error on a fifth of the paid invoices, each forecast from the others as on the day of the invoice.

    Beside it, the error of expecting the others' common median for all."""
    dated = paid.where("days_late is not null").withColumn("held", F.pmod(F.xxhash64("invoice_id"), F.lit(5)) == 0)
    held = dated.where("held").withColumn("overdue", F.datediff("invoice_date", "due_date"))
    rest = dated.where("not held")
    median = rest.agg(F.percentile("days_late", 0.5).alias("m")).first()["m"] or 0.0
    errors = forecast_lateness(held.where("overdue is not null"), fit_lateness(rest), prior).agg(
        F.avg(F.abs(F.col("expected_days_late") - F.col("days_late"))).alias("model"),
        F.avg(F.abs(F.col("days_late") - median)).alias("median")).first()
    return {"held_back_error": errors["model"] or 0.0, "held_back_error_of_median": errors["median"] or 0.0}


def late_payment_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 6, 30), prior: float = 2.0) -> DataFrame:
    """How late each open invoice that isn't overdue yet will be paid, learned only from what was paid by ``as_of``.

    Saves the fitted model with its parameters and its error on held-back invoices."""
    ctx = context(spark, tables_dir, materialize=False)
    day = F.lit(as_of)
    folder = new_run_dir(spark, "first_payments")  # read by the fit, its test and the forecast
    with_first_payment(ctx.t.invoices, ctx.current_rows.where(F.col("payment_date") <= day)).write.parquet(folder)
    known = spark.read.parquet(folder)
    path = model_dir(spark, tables_dir, f"lateness-{as_of}")
    paid = known.where("paid_on is not null")
    snapshots.replace_table(fit_lateness(paid), f"{path}/counts")
    record_fit(spark, path, {"model": "vendor_lateness", "as_of": as_of, "prior": prior}, held_back_errors(paid, prior))
    unpaid = known.where(F.col("paid_on").isNull() & (F.col("invoice_date") <= day) & (F.col("due_date") >= day))
    found = forecast_lateness(unpaid.withColumn("overdue", F.datediff(day, "due_date")), spark.read.parquet(f"{path}/counts"), prior)
    expected = F.date_add("due_date", F.round("expected_days_late").cast("int"))
    return found.select("invoice_id", "vendor_id", "amount", "due_date", "expected_days_late",
                        F.greatest(expected, F.date_add(day, 1)).alias("expected_payment_date"))
