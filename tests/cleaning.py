"""Build a constraint-clean copy of a tables folder for end-to-end tests.

Made-up cleaning for tests only: keeps the current row per payment, drops
rows whose keys or references break a load constraint, and fills required
values, so the strict daily run can pass its load and gate.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from paysentry.operators.payments import current_payments
from paysentry.sources.tables import Tables


def clean_copy(spark: SparkSession, src: str, dst: str) -> None:
    t = Tables(spark, src)

    def short(column, most):
        return F.length(F.col(column)) <= most

    vm = (t.vendor_master.where(F.col("vendor_id").isNotNull() & short("vendor_id", 50))
          .dropDuplicates(["vendor_id"])
          .withColumn("vendor_name", F.substring(F.coalesce("vendor_name", F.lit("unnamed")), 1, 200))
          .withColumn("category", F.coalesce("category", F.lit("Other")))
          .withColumn("credit_tier", F.when(F.col("credit_tier").isin("A", "B", "C"), F.col("credit_tier"))
                      .otherwise(F.lit("B"))))
    vids = vm.select("vendor_id")
    po = (t.purchase_orders.where(F.col("po_id").isNotNull()).dropDuplicates(["po_id"])
          .join(vids, "vendor_id", "left_semi"))
    inv = (t.invoices.where(F.col("invoice_id").isNotNull()).dropDuplicates(["invoice_id"])
           .join(vids, "vendor_id", "left_semi").join(po.select("po_id"), "po_id", "left_semi"))
    pay = (current_payments(t.payments).drop("replaced").join(vids, "vendor_id", "left_semi")
           .join(inv.select("invoice_id"), "invoice_id", "left_semi"))
    for name, df in [("vendor_master", vm), ("purchase_orders", po), ("invoices", inv), ("payments", pay)]:
        df.write.mode("overwrite").parquet(f"{dst}/{name}.parquet")
    for name in ["payment_labels", "payment_files", "chat_questions", "digest_log"]:
        t.get(name).write.mode("overwrite").parquet(f"{dst}/{name}.parquet")
