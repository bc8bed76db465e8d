"""Mixing of sources to target weights with a limit on how often a source repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.llm.quality import SPACE
from paysentry.llm.storage import set_apart, settle
from paysentry.operators.ordering import with_position

#: Documents of a source among which fractional repetitions are spread evenly over the sizes.
STRATUM = 4096
#: Starting points that are tried for the choice of each source.
STARTS = 16
#: Columns that hold what a choice depends on, while it is made.
OWN_COLUMNS = ["_s", "_n", "_key", "_stratum", "_place", "_whole", "_share", "_start", "_source", "_sums"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add the target of each source; sources has source, source_size and weight.

    The total size is shared by weight. Sources above ``max_epochs`` times their size are held there, and the rest is shared
    among the others by weight, until none is above. Only sums come to the driver."""
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = (F.col("weight") * F.lit(level) >= cap) | (F.col("weight") <= 0)
        held, weight = sources.agg(F.sum(F.when(full & (F.col("weight") > 0), cap)),
                                   F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            break
        new = (total - (held or 0.0)) / float(weight)
        if new <= level:
            break
        level = new
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least(cap, F.col("weight") * F.lit(level)))
                              .otherwise(0.0))


def mix(docs: DataFrame, weights: DataFrame, source_col: str = "source", text_col: str = "text", max_epochs: int = 3,
        seed: int = 0, drop_text: bool = False) -> DataFrame:
    """Decide how often each document goes into the mix: adds size (words), source_size, target, repeats and taken.

    weights: source (null for documents without one) and weight; a source that isn't listed gets nothing. Every document of
    a source is taken a whole number of times, and a seeded choice of them once more, so that the source comes near its
    target. The choice is spread over short and long documents: in the order of size, every so-many-th is chosen, from the
    start among STARTS that comes nearest. No document is taken more than ``max_epochs`` times. The choice depends on the
    rows and the seed alone. A null text has size 0. Input columns named like an added one are replaced; no rows are
    dropped; no documents give no rows.
    """
    docs, names = set_apart(docs.drop("size", "source_size", "target", "repeats", "taken"), OWN_COLUMNS)
    docs = docs.withColumns({"size": word_count(F.col(text_col)), "_key": F.xxhash64(F.lit(seed), *docs.columns)})
    docs = settle(docs.drop(text_col) if drop_text else docs)
    listed = weights.select(F.col("source").alias("_source"), F.col("weight").alias("_weight"))
    sizes = docs.groupBy(F.col(source_col).alias("_s")).agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_n"))
    sources = settle(sizes.join(listed, F.col("_s").eqNullSafe(F.col("_source")), "left").select(
        "_s", "source_size", "_n", F.coalesce("_weight", F.lit(0)).alias("weight")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = water_fill(sources, max_epochs).drop("weight").withColumns(
        {"_whole": F.floor(ratio), "_share": ratio - F.floor(ratio)})

    def placed(rows: DataFrame, of: DataFrame) -> DataFrame:
        rows = rows.join(of, F.col(source_col).eqNullSafe(F.col("_s"))).withColumn(
            "_stratum", F.pmod("_key", F.ceil(F.col("_n") / STRATUM)))
        order = Window.partitionBy("_s", "_stratum").orderBy("size", "_key")
        return rows.withColumn("_place", F.row_number().over(order))

    def chosen(start: Column) -> Column:
        start = F.pmod(start + F.pmod(F.xxhash64(F.lit(seed), "_s", "_stratum"), F.lit(1 << 20)) / (1 << 20), F.lit(1.0))
        return F.floor(F.col("_place") * F.col("_share") + start) - F.floor((F.col("_place") - 1) * F.col("_share") + start)

    tried = placed(docs.select(F.col(source_col), "size", "_key"), targets).groupBy("_s").agg(
        F.array(*[F.sum(F.col("size") * chosen(F.lit(i / STARTS))) for i in range(STARTS)]).alias("_sums"))
    tried = tried.select(F.col("_s").alias("_source"), "_sums")
    misses = F.transform("_sums", lambda x, i: F.struct(F.abs(x - F.col("_share") * F.col("source_size")), i.alias("i")))
    targets = targets.join(tried, F.col("_s").eqNullSafe(F.col("_source")), "left").withColumn(
        "_start", F.array_min(misses)["i"] / STARTS).drop("_source", "_sums")
    docs = placed(docs, targets).withColumn("repeats", (F.col("_whole") + chosen(F.col("_start"))).cast("long"))
    docs = docs.withColumn("taken", F.col("repeats") * F.col("size"))
    return docs.drop(*OWN_COLUMNS).withColumnsRenamed(names)


def cyclic_weights(docs: DataFrame, source_col: str = "source", cycle: tuple = (5, 2, 1)) -> DataFrame:
    """Weights for the sources in the order of their code points, null last: the cycle, repeated. One row per source."""
    names = docs.select(F.col(source_col).alias("source")).distinct()
    placed = with_position(names, [F.col("source").asc_nulls_last()])
    return placed.select("source", F.array(*map(F.lit, cycle))[((F.col("position") - 1) % len(cycle)).cast("int")].alias("weight"))


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every row of ``documents``: doc_id, size, source_size, target, taken, repeats."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs, cyclic_weights(docs), drop_text=True).select("doc_id", "size", "source_size", "target", "taken", "repeats")
