"""Vendor records that are probably one company entered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.operators.components import connected_components


def comparable_name(name: Column) -> Column:
    """The letters and decimal digits of a name in lower case; NULL when none are left."""
    return F.nullif(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def _shortened(text: Column) -> Column:
    """The text without one of its characters, in every way."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                       lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))))


def deletion_keys(name: Column, max_edits: int) -> Column:
    """Hashes of a name and of all that is left of it after up to ``max_edits`` deletions.

    Two names within ``max_edits`` edits have such a remainder in common: each
    edit is undone by deleting at most one character of either name.
    """
    texts = F.array(name)
    for _ in range(max_edits - 1):
        texts = F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, _shortened))))
    hashes = F.transform(texts, lambda t: F.xxhash64(t))
    if max_edits:
        shorter = F.transform(texts, lambda t: F.transform(_shortened(t), lambda s: F.xxhash64(s)))
        hashes = F.concat(hashes, F.flatten(shorter))
    return F.array_distinct(hashes)


def duplicate_vendors(vendor_master: DataFrame, max_edits: int = 1) -> DataFrame:
    """Vendors whose names are equal or nearly so, directly or through others, with their group.

    Equal names are first reduced to one, however many vendors carry it. The
    remaining names meet by what is left of them after a few deletions, which
    only names within twice ``max_edits`` share: a frequent word in many names
    brings none of them together. Their true distance then decides.
    """
    vendors = vendor_master.select("vendor_id", "vendor_name", comparable_name(F.col("vendor_name")).alias("name"))
    names = (vendors.where("name is not null").groupBy("name")
             .agg(F.min("vendor_id").alias("node"), F.count(F.lit(1)).alias("n")))
    keys = names.select("node", F.explode(deletion_keys(F.col("name"), max_edits)).alias("key"))
    pairs = (keys.withColumnRenamed("node", "a").join(keys.withColumnRenamed("node", "b"), "key")
             .where("a < b").select("a", "b").distinct())
    alike = (pairs.join(names.select(F.col("node").alias("a"), F.col("name").alias("a_name")), "a")
             .join(names.select(F.col("node").alias("b"), F.col("name").alias("b_name")), "b")
             .where(F.levenshtein("a_name", "b_name", max_edits) >= 0).select("a", "b"))
    grouped = names.join(connected_components(alike), "node", "left").select(
        "name", "n", F.coalesce("component", "node").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.sum("n").alias("group_size")).where("group_size > 1")
    return vendors.join(grouped.join(sizes, "group_id"), "name").select("vendor_id", "vendor_name", "group_id", "group_size")
