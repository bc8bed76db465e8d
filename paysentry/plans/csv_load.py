"""Loading the raw tables from headed CSV files, all four or none.

Cells are read as text. A cell that can't be read as its column's type
refuses the whole load and is listed with its file and row, so the sender can
mend it; the tables loaded before stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.columns import lit_ts
from paysentry.operators.payments import read_amount, read_date, read_flag
from paysentry.session import apply_defaults
from paysentry.sources import snapshots
from paysentry.sources.csv_io import scan_csv
from paysentry.sources.tables import KEYS, RAW_TABLES, SCHEMAS

READERS = {"date": read_date, "decimal(12,2)": read_amount, "boolean": read_flag}


def delivered_columns(table: str) -> dict[str, str]:
    """Name and type of every column that a file of this table has; the load itself adds ``loaded_at``."""
    return {f.name: f.dataType.simpleString() for f in SCHEMAS[table].fields if f.name != "loaded_at"}


def _typed(name: str, kind: str) -> Column:
    """The cell's value; text stays as it is, other cells are trimmed. NULL where missing or unreadable."""
    cell = F.when(F.col(name) != "", F.col(name))
    return READERS[kind](F.regexp_replace(cell, r"^\s+|\s+$", "")) if kind in READERS else cell


def _missing(name: str) -> Column:
    return F.coalesce(F.col(name) == "", F.lit(True))


def load_csv(spark: SparkSession, files: dict[str, str], root: str, run_ts=None) -> DataFrame:
    """Load one CSV file or folder per raw table into typed tables under ``root``, or refuse all.

    Returns a row per table and column: rows_read, missing_cells, bad_cells and
    loaded. Missing are empty cells only. A refused load publishes its unreadable
    cells under ``root/refused``: table, file, row key, column and text. A missing file or
    column stops the load.
    """
    apply_defaults(spark)
    tables = {t: scan_csv(spark, files[t], list(delivered_columns(t)), with_file=True) for t in RAW_TABLES}
    counts, bad = [], []
    for t, rows in tables.items():
        kinds = delivered_columns(t)
        wrong = {c: ~_missing(c) & _typed(c, k).isNull() for c, k in kinds.items()}
        found = rows.agg(F.count(F.lit(1)).alias("rows_read"), *[F.count_if(_missing(c)).alias(f"missing {c}") for c in kinds],
                         *[F.count_if(wrong[c]).alias(f"bad {c}") for c in kinds]).first()
        counts += [(t, c, found["rows_read"], found[f"missing {c}"], found[f"bad {c}"]) for c in kinds]
        cells = F.filter(F.array(*[F.when(w, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")))
                                   for c, w in wrong.items()]), lambda x: x.isNotNull())
        bad.append(rows.select(F.lit(t).alias("table_name"), "file_name", F.col(KEYS[t]).alias("row_key"),
                               F.explode(cells).alias("bad")).select("table_name", "file_name", "row_key", "bad.*"))
    loaded = not any(n for *_, n in counts)
    if loaded:
        stamp = lit_ts(run_ts) if run_ts is not None else F.localtimestamp()
        snapshots.publish_snapshot(spark, root, {
            t: rows.select(*[_typed(c, k).alias(c) for c, k in delivered_columns(t).items()], stamp.alias("loaded_at"))
            for t, rows in tables.items()})
    else:
        snapshots.publish_snapshot(spark, f"{root}/refused", {"bad_cells": reduce(DataFrame.unionByName, bad)})
    return spark.createDataFrame([(*c, loaded) for c in counts], "table_name string, column_name string, rows_read bigint, "
                                                                 "missing_cells bigint, bad_cells bigint, loaded boolean")
