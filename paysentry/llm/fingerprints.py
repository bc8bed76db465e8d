"""Fingerprints of documents that stay alike when a part of the text changes.

Of all 64-byte windows of a text, those with the least expected content are its features: windows are ranked by their
entropy, which few windows of prose have high, and a window is chosen where none near it ranks before it. Features go into
Bloom filters, the next filter being started when one is full. Two fingerprints are compared by the bits that their filters
have in common beyond what chance gives.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm.storage import map_arrow
from paysentry.llm.words import BLOCK_BYTES, BYTES, segments

WINDOW = 64
#: Texts of fewer bytes than the second number also have all of their windows of SHORT bytes as features, and those of fewer
#: than the first have no others. Between the two, an edit that changes the length a little leaves features in common.
SHORT, SHORT_TEXTS = 8, (192, 384)
#: A feature ranks first among so many windows on either side.
REACH = 8
FILTER_BITS, FILTER_FEATURES, BITS_PER_FEATURE = 2048, 160, 5

#: What the n-th equal byte adds to the sum of n log n over the bytes of a window, as a whole number.
_COUNTS = np.arange(WINDOW + 1)
_ADDS = np.diff(np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * (1 << 16)).astype(np.int64))


def _window_sums(data: np.ndarray) -> np.ndarray:
    """For each window, the sum of n log n over its bytes' counts; it is low where the entropy is high."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for d in range(1, min(WINDOW, len(data))):
        same = data[d:] == data[:-d]
        before[d:] += same
        after[:-d] += same
    total = np.cumsum(_ADDS[before])
    gone = np.cumsum(_ADDS[after])
    sums = total[WINDOW - 1:].copy()
    sums[1:] -= gone[: len(sums) - 1]
    return sums


def _long_features(values: np.ndarray, data: np.ndarray, ends: np.ndarray, owner: np.ndarray):
    """Start and hash of the windows that rank first among their neighbours."""
    at = np.arange(max(0, len(data) - WINDOW + 1))
    if not len(at):
        return at, at.astype(np.uint64)
    most = np.iinfo(np.uint64).max
    hashes = segments(values, at, at + WINDOW, BYTES)
    rank = (_window_sums(data).astype(np.uint64) >> np.uint64(12) << np.uint64(44)) | (hashes >> np.uint64(20))
    inside = at + WINDOW <= ends[owner[at]]
    rank[~inside] = most
    least, width = np.pad(rank, REACH, constant_values=most), 1
    while width < 2 * REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    chosen = np.flatnonzero(inside & (rank == np.minimum(least[:-1], least[1:])))
    return chosen, hashes[chosen]


def _block_features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    sizes, ends = np.diff(offsets), offsets[1:]
    owner = np.repeat(np.arange(len(ends)), sizes)
    values = data.astype(np.uint64) + np.uint64(1)
    long_at, long_hashes = _long_features(values, data, ends, owner)
    keep = sizes[owner[long_at]] >= SHORT_TEXTS[0]
    at = np.flatnonzero(sizes[owner] < SHORT_TEXTS[1])
    # The last windows of a text reach its end; a text shorter than a window is one feature.
    at = at[(at + SHORT <= ends[owner[at]]) | (at == offsets[owner[at]])]
    hashes = segments(values, at, np.minimum(at + SHORT, ends[owner[at]]), BYTES)
    at, hashes = np.concatenate((at, long_at[keep])), np.concatenate((hashes, long_hashes[keep]))
    order = np.argsort(at, kind="stable")
    cuts = np.searchsorted(owner[at[order]], np.arange(len(ends) + 1))
    return [hashes[order[a:b]] for a, b in zip(cuts, cuts[1:])]


def features_of(texts: list[str]) -> list[np.ndarray]:
    """Feature hashes of every text, in their order; an empty text has none."""
    out, block, size = [], [], 0
    for text in texts + [None]:
        if text is None or size >= BLOCK_BYTES:
            if block:
                offsets = np.cumsum([0] + [len(b) for b in block])
                out += _block_features(np.frombuffer(b"".join(block), np.uint8), offsets)
            block, size = [], 0
        if text is not None:
            block.append(text.encode("utf-8"))
            size += len(block[-1])
    return out


def filters(features: np.ndarray) -> np.ndarray:
    """Chained Bloom filters, one row each."""
    out = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), bool)
    which = np.arange(len(features)) // FILTER_FEATURES
    for i in range(BITS_PER_FEATURE):
        out[which, (features >> np.uint64(11 * i) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    return out


def text_of(chain: np.ndarray) -> str:
    return base64.b64encode(np.packbits(chain, axis=1).tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: for each filter of the shorter chain the best overlap with one of the other, weighted by its bits."""
    if a.shape == b.shape and (a == b).all():
        return 1.0
    if not len(a) or not len(b):
        return 0.0
    a, b = sorted((a, b), key=lambda chain: (len(chain), chain.sum()))
    bits_a, bits_b = a.sum(axis=1, dtype=np.float64), b.sum(axis=1, dtype=np.float64)
    common = (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.float64)
    chance = bits_a[:, None] * bits_b[None, :] / FILTER_BITS
    most = np.minimum(bits_a[:, None], bits_b[None, :])
    best = np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1).max(axis=1)
    return float((best * bits_a).sum() / bits_a.sum())


def _compare(batches):
    """From rows in the order of documents: each with its edited text and the next document. ``guest`` rows are only next."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    held: list[tuple] = []
    for batch in batches:
        rows = held + list(zip(*(batch.column(c).to_pylist() for c in ("range", "guest", "doc_id", "text"))))
        held = rows[-1:]
        chains = [filters(f) for f in features_of([r[3] for r in rows])]
        pairs = [i for i in range(len(rows) - 1) if not rows[i][1] and rows[i][0] == rows[i + 1][0]]
        edited = []
        for i in pairs:
            text, following = rows[i][3], rows[i + 1][3]
            k = len(text) // 4
            edited.append(text[: len(text) - k] + following[:k])
        out = []
        for i, text, found in zip(pairs, edited, features_of(edited)):
            chain = filters(found)
            out.append((rows[i][2], len(rows[i][3]), hashlib.sha256(text.encode("utf-8")).hexdigest(), text_of(chains[i]),
                        text_of(chain), likeness(chains[i], chain), likeness(chains[i], chains[i + 1])))
        columns = list(zip(*out)) if out else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def fingerprint_neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and measure how well the fingerprint bears an edit and tells the next document apart.

    The edited text has its last quarter of characters replaced by the start of the next document by id (after the last, the
    first). Returns a row per input row: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. A null text is empty; empty texts have an empty fingerprint, alike only to one another. Rows without an id
    come last; rows of one id are ordered by a hash of their text. Other columns are ignored; no documents give no rows.

    Documents are dealt out by ranges of ids. The first row of each range also visits the range before it, so that every
    document meets its next one whatever the number of ranges; only the bounds come to the driver.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    last = (1 << 63) - 1
    docs = docs.withColumn("rank", F.coalesce("doc_id", F.lit(last)))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("rank", [i / n for i in range(1, n)], 0.1 / n)))
    # Quantiles are floating-point numbers, in which the last rank is one too high.
    bounds = F.array(*[F.lit(min(int(b), last)) for b in bounds]) if bounds else F.array().cast("array<bigint>")
    docs = docs.withColumn("range", F.size(F.filter(bounds, lambda b: b < F.col("rank"))))
    firsts = dict(sorted((r[0], r[1]) for r in docs.groupBy("range").agg(F.min("rank")).collect()))
    if not firsts:
        return spark.createDataFrame([], "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                         "edited_fingerprint string, near_edited double, near_next double")
    used = list(firsts)
    visits = spark.createDataFrame([(r, firsts[r], used[i - 1]) for i, r in enumerate(used)],
                                   "range int, rank long, before int")
    home = F.struct(F.col("range"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("before").alias("range"), F.lit(True).alias("guest"))
    dealt = docs.join(F.broadcast(visits), ["range", "rank"], "left").select(
        "doc_id", "text", "rank", F.xxhash64("text").alias("tie"),
        F.explode(F.when(F.col("before").isNull(), F.array(home)).otherwise(F.array(home, visit))).alias("place"))
    dealt = dealt.select("place.*", "rank", "tie", "doc_id", "text").repartition("range").sortWithinPartitions(
        "range", "guest", "rank", "tie")
    return map_arrow(dealt.select("range", "guest", "doc_id", "text"), _compare,
                     "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                     "near_edited double, near_next double")


def fingerprinted_documents(spark, tables_dir: str) -> DataFrame:
    """Fingerprints of every row of the ``documents`` table."""
    return fingerprint_neighbours(spark.read.parquet(f"{tables_dir}/documents.parquet"))
