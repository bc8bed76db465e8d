"""Removal of passages that repeat word for word across or within documents.

Repeated windows are found level by level. The first level looks at short windows; only where such a window occurs more
than once in the corpus are windows of twice the length looked at, and so on up to the wanted length. Windows of that length
cover every longer repeat, so none longer are needed. Below the wanted length it is enough to look at one short window of each
long one, the one with the least hash: equal long windows agree on it, so a long window whose short one is unique is unique
itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paysentry.llm.storage import map_arrow, settle, whole_keys
from paysentry.llm.words import WordBlock, word_blocks

#: Place in the order of documents for those without an id.
LAST = (1 << 63) - 1


def levels(length: int, least: int = 8) -> list[int]:
    """Two or more window lengths up to ``length``, each twice the one before it (less one if odd)."""
    out = [-(-length // 2), length]
    while out[0] >= 2 * least:
        out.insert(0, -(-out[0] // 2))
    return out


def _anchors(block: WordBlock, length: int, short: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start words of all long windows, and for each the start and hash of its short window with the least hash."""
    at, hashes = block.windows(short)
    starts = block.windows(length)[0]
    if short == length or not len(starts):
        return starts, starts, hashes[: len(starts)]
    place = np.searchsorted(at, starts)
    best = place.copy()
    for d in range(1, length - short + 1):
        better = hashes[place + d] < hashes[best]
        best[better] = place[better] + d
    return starts, at[best], hashes[best]


def _owners(block: WordBlock, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document within the block and position within the document of words of a block."""
    owner = np.searchsorted(block.first, words, side="right") - 1
    return owner, words - block.first[owner]


def _sequences(batches):
    """Number of words of each document and a hash of their sequence."""
    for batch in batches:
        n, ids = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        for block in word_blocks(batch.column("text")):
            n[block.rows] = np.diff(block.first)
            ids[block.rows] = block.whole().view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("row_key"), batch.column("rank"), pa.array(n), pa.array(ids)],
                                         names=["row_key", "rank", "n_words", "sequence_id"])


def _first_level(length: int, short: int):
    """Anchor windows of the first level, named by the word sequence that they stand in."""
    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                whole = block.whole().view(np.int64)
                new = np.array([not (x in seen or seen.add(x)) for x in whole.tolist()], bool)
                _, anchor, hashes = _anchors(block, length, short)
                keep = np.concatenate(([True], anchor[1:] != anchor[:-1])) if len(anchor) else np.zeros(0, bool)
                anchor, hashes = anchor[keep], hashes[keep]
                owner, position = _owners(block, anchor)
                keep = new[owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[keep].view(np.int64)), pa.array(whole[owner[keep]]),
                     pa.array(position[keep].astype(np.int32))], names=["hash", "sequence_id", "position"])

    return run


def _next_level(length: int, short: int, longer: int):
    """Anchor windows of the next length inside the long windows whose anchors repeat."""
    def run(batches):
        for batch in batches:
            ids, ranks, repeats = (batch.column(c) for c in ("sequence_id", "doc_id", "positions"))
            ids, ranks = ids.to_numpy(), ranks.fill_null(LAST).to_numpy(zero_copy_only=False)
            for block in word_blocks(batch.column("text")):
                starts, anchor, _ = _anchors(block, length, short)
                owner, position = _owners(block, anchor)
                alive = np.zeros(len(starts), bool)
                ends = np.searchsorted(owner, np.arange(len(block.first)))
                for d in range(len(block.first) - 1):
                    part = slice(ends[d], ends[d + 1])
                    alive[part] = np.isin(position[part], repeats[block.rows.start + d].values.to_numpy())
                _, anchor, hashes = _anchors(block, length, longer)
                anchor, hashes = anchor[alive], hashes[alive]
                keep = np.concatenate(([True], anchor[1:] != anchor[:-1])) if len(anchor) else alive[:0]
                owner, position = _owners(block, anchor[keep])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[keep].view(np.int64)), pa.array(ids[block.rows][owner]),
                     pa.array(ranks[block.rows][owner]), pa.array(position.astype(np.int32))],
                    names=["hash", "sequence_id", "rank", "position"])

    return run


def _repeated(batches: Iterator[pa.RecordBatch]):
    """Windows whose hash also stands elsewhere, from rows sorted by hash, sequence and position."""
    for table in whole_keys(batches, "hash"):
        hashes, ids, position = (table[c].to_numpy() for c in ("hash", "sequence_id", "position"))
        new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])
                              | (position[1:] != position[:-1])))
        hashes, ids, position = hashes[new], ids[new], position[new]
        same = np.concatenate(([False], hashes[1:] == hashes[:-1], [False]))
        keep = same[1:] | same[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(position[keep])],
                                         names=["sequence_id", "position"])


def _later(batches: Iterator[pa.RecordBatch]):
    """Windows whose words start earlier too, from rows sorted by hash, document and position."""
    for table in whole_keys(batches, "hash"):
        hashes, docs, ids, position = (table[c].to_numpy() for c in ("hash", "rank", "sequence_id", "position"))
        first = np.concatenate(([True], hashes[1:] != hashes[:-1]))
        first = np.maximum.accumulate(np.where(first, np.arange(len(hashes)), 0))
        keep = (docs != docs[first]) | (position != position[first])
        yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(position[keep])],
                                         names=["sequence_id", "position"])


def _without(length: int):
    """Each document's text without the words that the given windows cover."""
    def run(batches):
        for batch in batches:
            copy, windows = batch.column("copied").to_pylist(), batch.column("positions")
            removed, texts, n_words = [], [], []
            for block in word_blocks(batch.column("text")):
                data = block.data.tobytes()
                for d in range(len(block.first) - 1):
                    row, a, b = block.rows.start + d, block.first[d], block.first[d + 1]
                    n = int(b - a)
                    gone = np.zeros(n + 1, np.int64)
                    if copy[row]:
                        gone[0], gone[n] = 1, gone[n] - 1
                    elif windows[row].is_valid:
                        at = windows[row].values.to_numpy()
                        gone[at] += 1
                        gone[at + length] -= 1
                    keep = np.flatnonzero(np.cumsum(gone[:n]) == 0)
                    spans = zip(block.starts[a:b][keep].tolist(), block.ends[a:b][keep].tolist())
                    texts.append(b" ".join([data[s:e] for s, e in spans]).decode("utf-8"))
                    removed.append(n - len(keep))
                    n_words.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in batch.schema.names if c not in ("copied", "positions")]
                + [pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                names=[c for c in batch.schema.names if c not in ("copied", "positions")]
                + ["n_words", "n_removed", "kept_text"])

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 20) -> DataFrame:
    """Take out every word covered by a window of ``length`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before it in the same document. Windows are judged on the given
    texts, not on what is left of them. Returns a row per input row: doc_id, text (as given), n_words, n_removed and
    kept_text (the kept words, joined by one space), and rest: a struct of the other columns, if there are any. A null text
    has no words. Rows without an id come after all others
    and count as one document, as do different texts of one id; repeated rows are treated alike. Texts shorter than a
    window are kept whole. An empty table gives no rows.

    Documents with the same words as an earlier one go as a whole and take no part in the search, so groups of copies of
    any size cost one row per document.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    rest = ["rest"] if others else []
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       *([F.struct(*others).alias("rest")] if others else []))
    given = docs.schema
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    sequences = settle(map_arrow(docs.select("row_key", F.coalesce("doc_id", F.lit(LAST)).alias("rank"), "text"), _sequences,
                                 "row_key long, rank long, n_words long, sequence_id long")
                       .where(F.col("n_words") >= length).drop("n_words").distinct())
    firsts = settle(sequences.groupBy("sequence_id").agg(F.min(F.struct("rank", "row_key")).alias("first"))
                    .select("sequence_id", F.col("first.rank").alias("first_rank"), F.col("first.row_key").alias("row_key")))
    steps = levels(length)
    found = map_arrow(docs.select("text"), _first_level(length, steps[0]), "hash long, sequence_id long, position int")
    for short, longer in zip(steps, steps[1:]):
        repeated = map_arrow(found.repartition("hash").sortWithinPartitions("hash", "sequence_id", "position"), _repeated,
                             "sequence_id long, position int")
        alive = (repeated.groupBy("sequence_id").agg(F.collect_list("position").alias("positions"))
                 .join(firsts, "sequence_id").select("sequence_id", "row_key", "positions"))
        # Same columns of docs as below, so that Spark deals out the texts only once.
        found = map_arrow(docs.join(alive, "row_key").select("sequence_id", "positions", "doc_id", "text", *rest),
                          _next_level(length, short, longer), "hash long, sequence_id long, rank long, position int")
    later = map_arrow(found.repartition("hash").sortWithinPartitions("hash", "rank", "position"), _later,
                      "sequence_id long, position int")
    windows = later.groupBy("sequence_id").agg(F.collect_list("position").alias("positions"))
    marks = (sequences.join(firsts.drop("row_key"), "sequence_id").join(windows, "sequence_id", "left")
             .select("row_key", (F.col("rank") > F.col("first_rank")).alias("copied"), "positions")
             .where("copied or positions is not null"))
    out = StructType([*given, StructField("n_words", LongType()), StructField("n_removed", LongType()),
                      StructField("kept_text", StringType())])
    return map_arrow(docs.join(marks, "row_key", "left").select("doc_id", "text", *rest, "copied", "positions"),
                     _without(length), out)


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """How much of each document repeats 20 or more words that stand earlier in the ``documents`` table.

    Columns doc_id, n_words, n_removed and kept_sha256, the digest of the kept words joined by one space."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kept = remove_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
