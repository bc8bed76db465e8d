"""Headed CSV deliveries: scan by column name, type to the raw schema, export.

CSV cells are read as text and columns are bound by header name, never by
position (a schema passed to the CSV reader binds by position). Typing uses
ANSI ``try_cast``: an empty cell, or an optional extra null token, becomes
NULL, and so does a cell that does not parse. ``plans.csv_load`` lists such
cells and refuses the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.columns import lit_ts
from paysentry.sources.snapshots import exists
from paysentry.sources.tables import SCHEMAS


def scan_csv(spark: SparkSession, path: str, columns: list[str], with_file: bool = False) -> DataFrame:
    """Read a headed CSV file or folder as text and keep ``columns`` by name, and ``file_name`` if wanted.

    A missing path or a missing column is an error. A file whose cells hold
    line breaks is read by one task; a line with an odd number of quotes
    tells. All others are split.
    """
    if not exists(spark, path):
        raise FileNotFoundError(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    breaks = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    df = (spark.read.option("header", True).option("inferSchema", False).option("multiLine", breaks)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("escape", '"').csv(path))
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return df.select(*columns, *([F.col("_metadata.file_name").alias("file_name")] if with_file else []))


def typed_load(text: DataFrame, table: str, run_ts=None, null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Cast text columns to the raw schema of ``table``; stamp ``loaded_at`` when absent."""
    out = []
    for f in SCHEMAS[table].fields:
        if f.name == "loaded_at" and f.name not in text.columns:
            out.append((lit_ts(run_ts) if run_ts is not None else F.localtimestamp()).alias(f.name))
            continue
        c = F.col(f.name).cast("string")
        blank = c == ""
        for tok in null_tokens:
            blank = blank | (c == tok)
        typed = F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})")
        out.append(F.when(blank, F.lit(None).cast(f.dataType)).otherwise(typed).alias(f.name))
    return text.select(*out)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a table as headed CSV part files (empty cells for NULL)."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
