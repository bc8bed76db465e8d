"""Alignment of the tokens that two tokenizers make of the same texts.

The one side is a byte-level BPE, the other a SentencePiece model that writes a space before every text, so both encode the
text with a space in front. Each token covers a range of its bytes. The start of every token falls into one token of the
other side; both directions together give all overlaps, and where overlapping tokens end together a group ends: the least
runs of tokens on both sides that stand for the same bytes. Neither side has a token with a space behind another character, so
words can be aligned by themselves, and a word that a block of texts repeats is encoded and aligned once.

A link is such a pair of tokens with a common end. Of its two byte strings one ends with the other, so there are no more
different links than tokens have endings: less than a million for vocabularies of this size, whatever the corpus. That is why
their counts can go to every executor.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm.packing import LONG_SPACE, SPLIT
from paysentry.llm.storage import map_arrow
from paysentry.session import new_run_dir

#: Characters after which a long text is cut, at the next place between two words.
PART = 1 << 20
#: Bytes of text that are aligned at once, and tokens that are counted at once.
BLOCK = 2 << 20

ALIGNMENT = ["doc_id", "a_ids", "a_ends", "b_ids", "b_ends"]

# Between words: a space behind another character, with more text behind it.
_CUT = re.compile(r"(?<=\S) (?=[\s\S])")


def parts(text: str) -> Iterator[str]:
    """A text in parts whose tokens are those of the whole; the space between two parts is left out, as encoding adds it."""
    start = 0
    while len(text) - start > PART and (cut := _CUT.search(text, start + PART)):
        yield text[start: cut.start()]
        start = cut.end()
    yield text[start:]


class Encoders:
    """Both tokenizers, from the bytes of their files, with the bytes of every token."""

    def __init__(self, ranks: bytes, tokenizer: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.fast = tiktoken.Encoding("alignment", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.tokenizer, self.whole = tokenizer, None
        self.long_space = re.compile(rf"\s{{{LONG_SPACE}}}")
        self.a_bytes = sorted(merges, key=merges.get)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]

    def a(self, text: str) -> list[int]:
        """Ids of the space and the text; strings of special tokens are plain text."""
        if len(text) < LONG_SPACE or not self.long_space.search(text):
            return self.fast.encode_ordinary(" " + text)
        if self.whole is None:
            import tokenizers

            self.whole = tokenizers.Tokenizer.from_str(self.tokenizer)
            self.whole.encode_special_tokens = True
        return self.whole.encode(" " + text, add_special_tokens=False).ids

    def a_words(self, words: list[str]) -> list[int]:
        """Ids of all words; together they are encoded fast. White space at a word's end would run into the next one's space."""
        ends = [i + 1 for i, word in enumerate(words) if word[-1].isspace()]
        runs = (" ".join(words[i:j]) for i, j in zip([0, *ends], [*ends, len(words)]) if i < j)
        return [token for run in runs for token in self.a(run)]

    def b(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, before which the model writes the space itself."""
        return self.model.encode(texts, num_threads=1)


def common_ends(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of both sides that overlap and end together, in order; each side has word, start, end and token."""
    a, b = a.assign(since=a["start"]), b.assign(since=b["start"])
    into_b = pd.merge_asof(a, b, on="start", by="word", suffixes=("_a", "_b"))
    into_a = pd.merge_asof(b, a, on="start", by="word", suffixes=("_b", "_a"))
    columns = ["token_a", "token_b", "end_a", "end_b"]
    # Tokens that start together found each other in both directions.
    overlaps = pd.concat([into_b[columns], into_a.loc[into_a["since_a"] < into_a["since_b"], columns]])
    ends = overlaps[overlaps["end_a"] == overlaps["end_b"]].sort_values("token_a")
    return ends["token_a"].to_numpy(np.int64), ends["token_b"].to_numpy(np.int64)


def _back(ids: list[int], known: list[bytes], text: str) -> bool:
    """Whether the tokens' bytes are those of the text with a space in front."""
    return b"".join([known[t] for t in ids]) == (" " + text).encode()


def _words(words: list[str], encoders: Encoders, lengths) -> tuple[list, np.ndarray]:
    """Tokens of some words for both sides, with the word of each, and the words that don't come back byte by byte.

    A token is twice its id, plus one where a group ends."""
    text, lost = " ".join(words), np.zeros(len(words), bool)
    sides = encoders.a_words(words), list(chain.from_iterable(encoders.b(words)))
    if not (_back(sides[0], encoders.a_bytes, text) and _back(sides[1], encoders.b_bytes, text)):
        for i, word in enumerate(words):
            lost[i] = not (_back(encoders.a(word), encoders.a_bytes, word)
                           and _back(encoders.b([word])[0], encoders.b_bytes, word))
        kept = [w for w, bad in zip(words, lost) if not bad]
        found = _words(kept, encoders, lengths)[0] if kept else [(np.zeros(0, np.int32), np.zeros(0, np.int64))] * 2
        return [(tokens, np.flatnonzero(~lost)[of]) for tokens, of in found], lost
    word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
    frames, found = [], []
    for ids, known in zip(sides, lengths):
        ids = np.array(ids, np.int32)
        ends = np.cumsum(known[ids])
        frames.append(pd.DataFrame({"word": np.searchsorted(word_ends, ends), "start": ends - known[ids], "end": ends,
                                    "token": np.arange(len(ids))}, dtype=np.int32))
        found.append((2 * ids, frames[-1]["word"].to_numpy()))
    for (tokens, _), last in zip(found, common_ends(*frames)):
        tokens[last] += 1
    return found, lost


def _block(rows: tuple[int, ...], texts: tuple[str, ...], encoders: Encoders, lengths) -> tuple[list, set]:
    """Tokens of some parts of texts for both sides with the row of each, and the rows with a word that is lost."""
    places: dict[str, int] = {}
    words = [[places.setdefault(w, len(places)) for w in _CUT.split(text)] for text in texts]
    rows = np.repeat(np.array(rows, np.int32), [len(w) for w in words])
    words = np.fromiter(chain.from_iterable(words), np.int64, len(rows))
    found, lost = _words(list(places), encoders, lengths)
    out = []
    for tokens, of in found:
        starts = np.searchsorted(of, np.arange(len(places) + 1))
        counts = np.diff(starts)[words]
        at = np.arange(counts.sum()) + np.repeat(starts[words] - np.cumsum(counts) + counts, counts)
        out.append((tokens[at], np.repeat(rows, counts)))
    return out, set(rows[lost[words]].tolist())


def slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive rows of ``most`` in size together, one at least."""
    ends, row = np.cumsum(sizes), 0
    while row < len(ends):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield slice(row, end)
        row = end


def _align(files):
    def run(batches):
        encoders = Encoders(*files.value)
        lengths = [np.array([len(t) for t in known]) for known in (encoders.a_bytes, encoders.b_bytes)]
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            for at in slices(sizes.astype(np.int64), BLOCK):
                texts = batch.column("text")[at.start: at.stop].to_pylist()
                blocks = [[]]
                for row, text in enumerate(texts):
                    for part in parts(text) if text else ():
                        blocks[-1].append((row, part))
                        if len(part) >= PART:
                            blocks.append([])
                found = [_block(*zip(*block), encoders, lengths) for block in blocks if block]
                lost = set().union(*(rows for _, rows in found))
                columns = [batch.column("doc_id")[at.start: at.stop]]
                for side in (0, 1):
                    pieces = [block[side] for block, _ in found]
                    tokens, of = (np.concatenate(x) for x in zip(*pieces)) if pieces else (np.zeros(0, np.int32),) * 2
                    if lost:
                        kept = ~np.isin(of, list(lost))
                        tokens, of = tokens[kept], of[kept]
                    cuts = np.searchsorted(of, np.arange(len(texts) + 1))
                    rows = [tokens[i:j] for i, j in zip(cuts, cuts[1:])]
                    columns += [pa.array([(r >> 1).astype("<u2").tobytes() for r in rows], pa.binary()),
                                pa.array([np.packbits(r & 1).tobytes() for r in rows], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=ALIGNMENT)

    return run


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token ids of both sides for every text, and which of them end a group.

    Returns a row per input row: doc_id, a_ids, a_ends, b_ids and b_ends. Ids are 16-bit little-endian numbers, ends a bit for
    each token, the highest bit of a byte first; ``unpack`` reads both. The n-th groups of both sides belong together. Null and empty texts, and those that either tokenizer doesn't give back
    byte by byte (SentencePiece turns U+2581 into a space), have no tokens. Rows without an id and repeated rows are encoded
    like any other; other columns are ignored; no documents give no rows.

    tokenizer_dir holds byte_bpe_50k (.tiktoken and .json) and piece_bpe_32k.model and defaults to the environment variable
    TOKENIZER_DIR; the driver reads the files and sends them to the executors.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with (open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as ranks, open(f"{folder}/piece_bpe_32k.model", "rb") as pieces,
          open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as tokenizer):
        files = docs.sparkSession.sparkContext.broadcast((ranks.read(), tokenizer.read(), pieces.read()))
    return map_arrow(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), _align(files),
                     "doc_id long, a_ids binary, a_ends binary, b_ids binary, b_ends binary")


def unpack(ids: pa.Array, ends: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of a column and whether each ends a group, with the offsets of the rows."""
    ids = ids.to_pylist()
    counts = np.array([len(x) // 2 for x in ids], np.int64)
    bits = [np.unpackbits(np.frombuffer(e, np.uint8), count=n) for e, n in zip(ends.to_pylist(), counts)]
    return (np.frombuffer(b"".join(ids), "<u2").astype(np.int64), np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool),
            np.concatenate(([0], np.cumsum(counts))))


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Ids and both unpacked sides of all rows, a bounded number of tokens at a time."""
    for batch in batches:
        for at in slices(pc.binary_length(batch.column("a_ids")).to_numpy().astype(np.int64), BLOCK):
            _, a_ids, a_ends, b_ids, b_ends = (batch.column(c)[at.start: at.stop] for c in ALIGNMENT)
            yield batch.column("doc_id")[at.start: at.stop], unpack(a_ids, a_ends), unpack(b_ids, b_ends)


def _links(a: tuple, b: tuple) -> np.ndarray:
    """The last tokens of every group as one number."""
    return (b[0][b[1]] << 32) + a[0][a[1]]


def link_counts(alignments: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked in all texts: columns link (b's id * 2^32 + a's id) and n."""
    def run(batches):
        for _, a, b in _shares(batches):
            links, n = np.unique(_links(a, b), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(n)], names=["link", "n"])

    found = map_arrow(alignments.select(*ALIGNMENT), run, "link long, n long")
    return found.groupBy("link").agg(F.sum("n").alias("n"))


def _written(a_ids, a_ends, b_ids, b_ends, names) -> str:
    """Groups as text, like ``a1,a2|b1;a3|b2,b3``."""
    comma, bar, semicolon = names
    a_last, b_last = np.flatnonzero(a_ends), np.flatnonzero(b_ends)
    a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    out = np.empty(len(a_ids) + len(b_ids), dtype=object)
    a_at = np.arange(len(a_ids)) + np.repeat(b_last + 1 - b_sizes, a_sizes)
    b_at = np.arange(len(b_ids)) + np.repeat(a_last + 1, b_sizes)
    out[a_at], out[b_at] = comma[a_ids], comma[b_ids]
    out[a_at[a_last]], out[b_at[b_last]] = bar[a_ids[a_last]], semicolon[b_ids[b_last]]
    return "".join(out.tolist())[:-1]


def _measure(counts):
    def run(batches):
        links, n, best = counts.value
        names = [np.array([f"{i}{mark}" for i in range(1 << 16)], dtype=object) for mark in ",|;"]
        for doc_ids, a, b in _shares(batches):
            at = np.searchsorted(links, _links(a, b))
            offsets = np.concatenate(([0], np.cumsum(a[1])))[a[2]]
            totals = [np.diff(np.concatenate(([0], np.cumsum(x)))[offsets]) for x in (n[at], best[at])]
            digests = []
            for i, j, k, m in zip(a[2], a[2][1:], b[2], b[2][1:]):
                text = i < j and _written(a[0][i:j], a[1][i:j], b[0][k:m], b[1][k:m], names)
                digests.append(hashlib.sha256(text.encode()).hexdigest() if text else "")
            yield pa.RecordBatch.from_arrays(
                [doc_ids, *map(pa.array, (np.diff(a[2]), np.diff(b[2]), np.diff(offsets), np.diff(offsets), totals[1],
                                          totals[0])), pa.array(digests, pa.string())],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return run


def measure_alignments(alignments: DataFrame) -> DataFrame:
    """Per document, its numbers of tokens, groups and links, how many of these are the most frequent of their second token,
    the sum of the links' counts in all texts, and the SHA-256 of the groups as text (empty without tokens)."""
    counts = link_counts(alignments).toPandas().sort_values("link")
    links, n = counts["link"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    best = (counts["n"] == counts.groupby(links >> 32)["n"].transform("max")).to_numpy(np.int64)
    return map_arrow(alignments, _measure(alignments.sparkSession.sparkContext.broadcast((links, n, best))),
                     "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                     "groups_sha256 string")


def aligned_documents(spark, tables_dir: str) -> DataFrame:
    """How the tokens of both tokenizers fit together in every row of ``documents``."""
    folder = new_run_dir(spark, "alignments")
    align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet")).write.parquet(folder)
    return measure_alignments(spark.read.parquet(folder))
