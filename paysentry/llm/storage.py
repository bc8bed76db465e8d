"""Lineage cuts and streaming over sorted partitions, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from paysentry.session import checkpoint_root, ship_package


def settle(df: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder once and read it from there.

    Later steps neither recompute it nor need the executors that made it. Spark's context cleaner removes the
    files when nothing refers to the frame any more, where the cluster enables that.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def set_apart(df: DataFrame, names: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns called like one of ``names``, which a step needs for itself; also returns how to name them back."""
    renamed = {c: f"{c} of the input" for c in df.columns if c in names}
    return df.withColumnsRenamed(renamed), {new: old for old, new in renamed.items()}


#: Most data of one Arrow batch. Executor and Python worker hold several batches for each running task.
BATCH_BYTES = "8m"


def map_arrow(df: DataFrame, function, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package available on the executors, in batches of bounded size."""
    ship_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(function, schema)


def whole_keys(batches: Iterator[pa.RecordBatch], key: str, rows: int = 1 << 18) -> Iterator[pa.Table]:
    """Join the batches of a partition sorted by ``key`` to tables that hold each of their keys completely."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        if sum(t.num_rows for t in held) < rows:
            continue
        table = pa.concat_tables(held).combine_chunks()
        keys = table[key].to_numpy()
        cut = int(keys.searchsorted(keys[-1]))
        if cut:
            yield table.slice(0, cut)
        held = [table.slice(cut)]
    if held:
        yield pa.concat_tables(held).combine_chunks()
