"""Packing of tokenised documents into sequences of a fixed length.

Lengths are packed, not documents. All ways to fill a sequence exactly with up to three lengths are enumerated, and
non-negative least squares finds how often each must be used to explain the histogram of lengths. The counts are rounded
down to what is there; the few pieces left over are packed longest first, each into the fullest sequence that it still fits.
Each pattern then stands for a run of pieces of its lengths, and every piece finds its place by its rank among its equals.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.llm.storage import map_arrow, settle

#: How byte_bpe_50k splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder overflows its stack on runs of about a million white-space characters; runs from here on go the other way.
LONG_SPACE = 100_000
#: Parts in which pieces of one length are ranked. Only pieces that leave room are, at most one of each document.
BUCKETS = 64


def fill_patterns(size: int) -> np.ndarray:
    """All multisets of one to three lengths that add up to ``size``, padded with zeros, longest first."""
    a = np.arange(1, size + 1)
    pairs = np.stack([size - a[: size // 2], a[: size // 2]], axis=1)
    triples = [np.stack([size - c - b, b, np.full_like(b, c)], axis=1)
               for c in range(1, size // 3 + 1) for b in [np.arange(c, (size - c) // 2 + 1)]]
    return np.concatenate([[[size, 0, 0]], np.pad(pairs, ((0, 0), (0, 1))), *triples])


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradients: how often each pattern is used."""
    size = len(histogram)

    def used(x):
        out = sum(np.bincount(patterns[:, i], x, size) for i in range(3))
        out[0] = 0
        return out

    scale = np.ones(len(patterns))
    for _ in range(20):  # largest eigenvalue, for the step length
        scale = (r := used(scale))[patterns].sum(axis=1)
        scale /= (norm := np.linalg.norm(scale))
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, y + (histogram - used(y))[patterns].sum(axis=1) / norm)
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        x, y, t = new, new + (t - 1) / after * (new - x), after
    return x


def pack_lengths(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences use each, for a histogram over 0 to the sequence length."""
    size = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    patterns = fill_patterns(size)
    counts = fit_counts(patterns, left.astype(float))
    out = []
    for p in np.argsort(-counts, kind="stable")[: int((counts >= 1).sum())]:
        lengths = [n for n in patterns[p].tolist() if n]
        times = min([int(counts[p]), *(int(left[n]) // lengths.count(n) for n in lengths)])
        if times:
            out.append((tuple(lengths), times))
            for n in lengths:
                left[n] -= times
    bins: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    spaces: list[int] = []
    for n in range(size, 0, -1):
        count = int(left[n])
        while count:
            at = bisect_left(spaces, n)
            if at < len(spaces):
                space = spaces[at]
                held, times = bins[space].pop()
                if not bins[space]:
                    del bins[space], spaces[at]
            else:
                space, held, times = size, (), count
            # No more sequences than these pieces fill; the next turns go on with the ones begun here.
            used = min(times, -(-count // (space // n)))
            if held and times > used:
                if space not in bins:
                    insort(spaces, space)
                bins.setdefault(space, []).append((held, times - used))
            if space - n not in bins:
                insort(spaces, space - n)
            bins.setdefault(space - n, []).append((held + (n,), used))
            count -= used
    return out + [packed for kept in bins.values() for packed in kept]


def _encoder(ranks: bytes, tokenizer: str):
    """Function from a text to its ids, those of ``tokenizer``.

    The ranks hold the same vocabulary and encode several times faster. They know no added tokens such as ``<|endoftext|>``,
    so texts with one, and those with very long white space, are encoded by the tokenizer itself."""
    import tiktoken
    import tokenizers

    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
    added = [token["content"] for token in json.loads(tokenizer)["added_tokens"]]
    long_space = re.compile(rf"\s{{{LONG_SPACE}}}")
    whole = None

    def encode(text: str) -> list[int]:
        nonlocal whole
        if not any(token in text for token in added) and (len(text) < LONG_SPACE or not long_space.search(text)):
            return fast.encode_ordinary(text)
        whole = whole or tokenizers.Tokenizer.from_str(tokenizer)
        return whole.encode(text, add_special_tokens=False).ids

    return encode


def _pieces(vocabulary, size: int, end_id: int, with_ids: bool):
    def run(batches):
        encode = _encoder(*vocabulary.value)
        for batch in batches:
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            rows: dict[str, list] = {n: [] for n in names}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array(encode(text or "") + [end_id], dtype="<u4")
                cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    data = ids[a:b].tobytes()
                    for name, value in zip(names, (doc_id, piece, a, b - a, zlib.crc32(data), data if with_ids else None)):
                        rows[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[n], kind) for n, kind in zip(names, (pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                                                    pa.int64(), pa.binary()))], names=names)

    return run


def _places(plan):
    def run(batches):
        keys, sequences, offsets = plan.value
        for batch in batches:
            key = (batch.column("length").to_numpy() << 40) + batch.column("rank").to_numpy()
            at = np.searchsorted(keys, key, side="right") - 1
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])],
                names=[*kept, "sequence_id", "offset"])

    return run


def pack(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         size: int = 1024, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Tokenise documents and place them in as few sequences of ``size`` tokens as the method finds.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, ids (little-endian 32-bit; null unless ``with_ids``),
    sequence_id and offset. A document is its tokens and ``end_id``; a null text has the latter only. Longer documents are
    cut into whole sequences, and what is over comes first. Repeated rows are packed as often as they occur. The string of
    an added token such as ``<|endoftext|>`` is that one token. Columns other than the two named ones are ignored; no documents give no rows.

    tokenizer_dir holds ``byte_bpe_50k.json`` and ``byte_bpe_50k.tiktoken`` and defaults to the environment variable
    TOKENIZER_DIR; the driver reads the files and sends them to the executors. Only the histogram of lengths and its patterns meet on the driver, whatever the
    number of documents.
    """
    spark = docs.sparkSession
    stem = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{stem}.tiktoken", "rb") as ranks, open(f"{stem}.json", encoding="utf-8") as tokenizer:
        vocabulary = spark.sparkContext.broadcast((ranks.read(), tokenizer.read()))
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = settle(map_arrow(docs, _pieces(vocabulary, size, end_id, with_ids), "doc_id long, piece int, start long, length long, "
                                                                            "ids_crc32 long, ids binary"))
    # A full sequence needs no partner: it stays where it is, and its number is of no other sequence.
    full = pieces.where(F.col("length") == size).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
                                                        F.lit(0).cast("long").alias("offset"))
    pieces = pieces.where(F.col("length") < size)
    bucket = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(BUCKETS))
    counts = pieces.groupBy("length", bucket.alias("bucket")).count()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = settle(counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))))
    histogram = np.zeros(size + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = n

    runs, used, sequence = [], np.zeros(size + 1, np.int64), 0
    for lengths, times in pack_lengths(histogram):
        offset = 0
        for n in lengths:
            runs.append(((n << 40) + int(used[n]), sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    keys, sequences, offsets = (np.array(c, np.int64) for c in (zip(*sorted(runs)) if runs else ((), (), ())))
    plan = spark.sparkContext.broadcast((keys, sequences, offsets))

    rank = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")) - 1
    ranked = (pieces.withColumn("bucket", bucket).withColumn("rank", rank)
              .join(F.broadcast(counts.select("length", "bucket", "before")), ["length", "bucket"]))
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "ids", (F.col("rank") + F.col("before"))
                           .cast("long").alias("rank"))
    return full.union(map_arrow(ranked, _places(plan), "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                                       "ids binary, sequence_id long, offset long"))


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """Place of every piece of the ``documents`` table in sequences of 1024 tokens."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), with_ids=False).drop("ids")
