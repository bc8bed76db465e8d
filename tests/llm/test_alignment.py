"""Token alignment against a plain comparison of token ends; all texts are made up for the tests."""

import hashlib
import os
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import sentencepiece
import tokenizers

from paysentry.llm import alignment
from paysentry.llm.alignment import align_tokens, measure_alignments, parts

TEXTS = [None, "", " ", "\n", "one", " two  spaces ", "don't stop<|endoftext|> now <s> </s> <0x41>", "a▁b", "日本語 text, naïve café ﬁne",
         "tab\tand\r\nlines\n\n  indented", "😀😀 emoji ́ ‍", "x" * 300, "same text again", "same text again", "nul\0byte",
         "The quick brown fox jumps over the lazy dog. " * 40, "\xa0no-break　ideographic", "12345 67,890.12 $%&",
         "ends in spaces  ", "  starts with spaces", "ends in lines\n\n", "   starts with more"]


def _tokens(texts, folder):
    """Ids with the offsets where tokens end; none where a side doesn't give the text back."""
    a_side = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, b_side.id_to_piece(i)) for i in b)]
        sides = []
        for ids, tokens in ((a, a_bytes), (b, b_bytes)):
            if text and b"".join(tokens) == (" " + text).encode():
                sides.append([(sum(map(len, tokens[: i + 1])), t) for i, t in enumerate(ids)])
        yield sides if len(sides) == 2 else ([], [])


def _expected(texts, folder):
    links, found = Counter(), []
    for a, b in _tokens(texts, folder):
        ends, groups, pairs, before = sorted({e for e, _ in a} & {e for e, _ in b}), [], [], 0
        for end in ends:
            runs = [[t for e, t in side if before < e <= end] for side in (a, b)]
            groups.append("|".join(",".join(map(str, run)) for run in runs))
            pairs.append((runs[0][-1], runs[1][-1]))
            before = end
        links.update(pairs)
        found.append((len(a), len(b), pairs, ";".join(groups)))
    best = {}
    for (_, b), n in links.items():
        best[b] = max(n, best.get(b, 0))
    return [(a, b, len(p), len(p), sum(links[x] == best[x[1]] for x in p), sum(links[x] for x in p),
             hashlib.sha256(text.encode()).hexdigest() if text else "") for a, b, p, text in found]


def test_alignments_equal_common_ends(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id here", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a_ids int").coalesce(2)
    found = measure_alignments(align_tokens(docs)).collect()
    expected = _expected([t for _, t, _ in rows], os.environ["TOKENIZER_DIR"])
    assert len(found) == len(rows)
    assert {r[0]: tuple(r)[1:] for r in found} == dict(zip([i for i, _, _ in rows], expected))


def test_ids_and_ends(spark):
    docs = spark.createDataFrame([(1, "hello there"), (2, None)], "doc_id long, text string")
    found = align_tokens(docs).toArrow()
    sides = [alignment.unpack(found[f"{side}_ids"], found[f"{side}_ends"]) for side in "ab"]
    for ids, ends, offsets in sides:
        assert len(ids) == len(ends) == max(offsets) > 0 and ends[-1]
    assert sides[0][1].sum() == sides[1][1].sum()
    assert align_tokens(docs.limit(0)).count() == 0
    assert measure_alignments(align_tokens(docs.limit(0))).count() == 0


def _vocabulary():
    folder = os.environ["TOKENIZER_DIR"]
    with (open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as ranks, open(f"{folder}/piece_bpe_32k.model", "rb") as pieces,
          open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as tokenizer):
        return ranks.read(), tokenizer.read(), pieces.read()


def test_a_long_text_is_encoded_in_parts(monkeypatch):
    text = "".join(t or "" for t in TEXTS if t != "a▁b") + " x  y \n z's  end " * 20
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": [text, "a▁b " * 60, "end"]})
    files = SimpleNamespace(value=_vocabulary())
    whole = pa.Table.from_batches(alignment._align(files)([texts])).to_pylist()
    monkeypatch.setattr(alignment, "PART", 50)
    monkeypatch.setattr(alignment, "BLOCK", 100)
    cut = list(parts(text))
    assert len(cut) > 10 and " ".join(cut) == text
    assert pa.Table.from_batches(alignment._align(files)([texts])).to_pylist() == whole
    assert len(whole[0]["a_ids"]) > 1000 and whole[1]["a_ids"] == b""
