"""Global positions without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one
task. ``with_position`` instead range-partitions the rows by the ordering
into a fixed number of partitions and sorts within each, so partition index
order is the global order. ``monotonically_increasing_id`` then gives each
row its index inside its partition (the id is partition << 33 plus that
index), and a per-partition count, one row per partition, gives each
partition's offset. The numbered rows are checkpointed before they are
counted: range bounds are sampled anew in every plan, so counts and rows must
come from one and the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysentry.session import checkpoint_root


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  first: bool = True, partitions: int | None = None) -> DataFrame:
    """Add a 1-based position column following ``order`` (a total order).

    ``order`` must end with a unique key so positions are deterministic.
    The position column comes first when ``first`` is true, else last.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.select(*cols, F.spark_partition_id().alias("_pp"),
                            F.monotonically_increasing_id().alias("_mid"))
    checkpoint_root(spark)
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_pp").agg(F.count(F.lit(1)).alias("_n"))
    # one row per range partition: a running sum over them is tiny
    offsets = counts.select("_pp", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pp").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    pos = (F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_pp").cast("long"), 33) + 1).alias(name)
    j = tagged.join(F.broadcast(offsets), "_pp")
    return j.select(pos, *cols) if first else j.select(*cols, pos)
