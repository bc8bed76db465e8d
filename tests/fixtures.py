"""Small hand-built tables with known answers.

All rows are made up for the tests. The edge-case set has four vendors:
V1 pays twice on one day and once without an invoice, V2 pays late and is
disputed, V3 has an order but no payments, V4 pays an invoice of amount 0.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from paysentry.sources.tables import SCHEMAS

D = dt.date
TS = dt.datetime(2024, 6, 29, 12, 0, 0)


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


def edge_case_rows() -> dict[str, list[tuple]]:
    vm = [("V1", "Alder-Birch", "Logistics", "A", D(2020, 1, 1), True, "a@x.example", TS),
          ("V2", "Cedar Ltd", "Consulting", "C", D(2020, 1, 1), True, "c@x.example", TS),
          ("V3", "Elm-Oak", "Marketing", "B", D(2020, 1, 1), True, "e@x.example", TS),
          ("V4", "Fir-Maple", "Logistics", "B", D(2020, 1, 1), True, "f@x.example", TS)]
    po = [("O1", "V1", D(2024, 1, 1), Decimal("5000.00"), "closed", "IT", TS),
          ("O2", "V1", D(2024, 1, 2), Decimal("5000.00"), "cancelled", "IT", TS),
          ("O3", "V2", D(2023, 12, 1), Decimal("90000.00"), "closed", "HR", TS),
          ("O4", "V3", D(2024, 1, 1), Decimal("100.00"), "open", "HR", TS)]
    inv = [("N1", "O1", "V1", D(2024, 1, 2), Decimal("1000.00"), D(2024, 2, 1), "paid", TS),
           ("N2", "O3", "V2", D(2023, 12, 2), Decimal("40000.00"), D(2024, 1, 1), "paid", TS),
           ("N3", "O4", "V4", D(2024, 5, 2), Decimal("0.00"), D(2024, 6, 1), "paid", TS)]
    pay = [("Y1", "N1", "V1", D(2024, 1, 27), Decimal("1000.00"), False, TS),
           ("Y2", "N1", "V1", D(2024, 1, 27), Decimal("3000.00"), False, TS),
           ("Y3", None, "V1", D(2024, 6, 20), Decimal("2000.00"), False, TS),
           ("Y4", "N2", "V2", D(2024, 2, 10), Decimal("50000.00"), True, TS),
           ("Y5", "N2", "V2", D(2024, 2, 20), Decimal("50000.00"), False, TS),
           ("Y6", "N3", "V4", D(2024, 5, 26), Decimal("500.00"), False, TS)]
    return {"vendor_master": vm, "purchase_orders": po, "invoices": inv, "payments": pay}
