"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that its predecessor kept and returns documents again, with the same columns; the last one
returns the places of their tokens. Each result is written as Parquet and read again, so a stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.mixing import cyclic_weights, mix
from paysentry.llm.ngram_join import near_duplicates
from paysentry.llm.packing import pack
from paysentry.llm.passages import remove_repeated_passages
from paysentry.llm.quality import quality
from paysentry.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts don't; an empty table gives no rows."""
    return quality(docs).where("kept").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id, and of equal ids the least by content.

    Rows that are equal in every column count as one. Documents without an id take part; one of them stays only where no
    member of its group has an id. Null and empty texts resemble nothing and stay."""
    row = F.xxhash64(*docs.columns)
    groups = near_duplicates(docs.select(row.alias("row"), "text"), "row").select(F.col("doc_id").alias("row"), "component_id")
    ids = docs.select(row.alias("row"), F.struct(F.col("doc_id").isNull(), "doc_id", row).alias("order"))
    kept = groups.join(ids, "row").groupBy("component_id").agg(F.min_by("row", "order").alias("row")).select("row")
    whole = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row"))
    return whole.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 20 or more words that an earlier one has; the others keep their white space."""
    cleaned = remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    columns = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return cleaned.select(*[columns.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them. Those without a source are a source of their own."""
    taken = mix(docs, cyclic_weights(docs)).where("repeats > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece with its sequence and offset. A null text is packed as its end mark alone."""
    return pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; results go under the shared folder in spark.checkpoint.dir."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
