"""Reading the procurement tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Columns are
selected by name and cast to the declared types, so a wider file or a file
with a compatible physical type still yields the same schema; the projection
lets Catalyst prune columns down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)

MONEY = DecimalType(12, 2)


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, StructType] = {
    "vendor_master": _schema(
        ("vendor_id", StringType()), ("vendor_name", StringType()),
        ("category", StringType()), ("credit_tier", StringType()),
        ("registration_date", DateType()), ("is_active", BooleanType()),
        ("contact_email", StringType()), ("loaded_at", TimestampNTZType())),
    "vendor_history": _schema(
        ("entry_id", LongType()), ("vendor_id", StringType()), ("valid_from", DateType()),
        ("category", StringType()), ("credit_tier", StringType()), ("is_active", BooleanType()),
        ("recorded_at", TimestampNTZType())),
    "purchase_orders": _schema(
        ("po_id", StringType()), ("vendor_id", StringType()),
        ("po_date", DateType()), ("total_amount", MONEY),
        ("status", StringType()), ("department", StringType()),
        ("loaded_at", TimestampNTZType())),
    "invoices": _schema(
        ("invoice_id", StringType()), ("po_id", StringType()),
        ("vendor_id", StringType()), ("invoice_date", DateType()),
        ("amount", MONEY), ("due_date", DateType()), ("status", StringType()),
        ("loaded_at", TimestampNTZType())),
    "payments": _schema(
        ("payment_id", StringType()), ("invoice_id", StringType()),
        ("vendor_id", StringType()), ("payment_date", DateType()),
        ("amount", MONEY), ("is_disputed", BooleanType()),
        ("loaded_at", TimestampNTZType())),
    "payment_labels": _schema(
        ("payment_id", StringType()), ("planted_pattern", StringType())),
    "payment_files": _schema(
        ("file_name", StringType()), ("line_no", LongType()),
        ("payment_id", StringType()), ("invoice_id", StringType()),
        ("vendor_id", StringType()), ("payment_date", StringType()),
        ("amount", StringType()), ("is_disputed", StringType()),
        ("received_at", TimestampNTZType())),
    "chat_questions": _schema(
        ("question_id", StringType()), ("asked_at", TimestampNTZType()),
        ("question", StringType())),
    "digest_log": _schema(
        ("id", LongType()), ("narrative", StringType()), ("run_date", DateType()),
        ("model_version", StringType()), ("provider", StringType()),
        ("created_at", TimestampNTZType())),
}

# The four raw tables a load refreshes together, with their key column.
RAW_TABLES = ["vendor_master", "purchase_orders", "invoices", "payments"]
KEYS = {"vendor_master": "vendor_id", "purchase_orders": "po_id",
        "invoices": "invoice_id", "payments": "payment_id"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table from a folder of Parquet datasets."""
    return conform(spark.read.parquet(table_path(root, name)), name)


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).payments``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
