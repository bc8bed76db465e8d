"""Corpus operators against brute force on small rows; all texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from paysentry.operators.components import connected_components
from paysentry.llm.fingerprints import fingerprint_neighbours
from paysentry.llm.licences import TEMPLATES, find_licences
from paysentry.llm.main_text import blocks, main_text
from paysentry.llm.mixing import cyclic_weights, mix
from paysentry.llm.packing import pack
from paysentry.llm.passages import remove_repeated_passages
from paysentry.llm.quality import quality
from paysentry.llm.sharding import place, slot_owners
from paysentry.llm.url_rules import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, slot int"


def _texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "and", "é", "日本"]
    base = [" ".join(rng.choices(vocabulary, k=n)) for n in (3, 5, 30, 60, 200, 3000)]
    texts = [None, "", " \n\t ", "one", "One", "a b c d e"] + base + base[2:5]
    for text in base[2:5] * 15:  # near copies, of which some are linked only through others
        words = text.split()
        for _ in range(rng.randrange(1, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(("\n" if rng.random() < .5 else " ").join(words))
    return texts + [base[4] + " " + base[3], base[3] + " " + base[3]]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "x", 1) for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _labels(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def test_connected_components(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(90), rng.randrange(90)) for _ in range(60)] + [(i, i + 1) for i in range(100, 130)]
    frame = spark.createDataFrame(edges + [(None, 3), (7, 7)], "x long, y long")
    found = {r.node: r.component for r in connected_components(frame).collect()}
    linked = [(a, b) for a, b in edges if a != b]
    assert found == _labels(linked, {n for e in linked for n in e})


def test_repeated_passages(docs, rows):
    seen, want = {}, {}
    for i, text, *_ in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for j in range(len(words) - 19):
            if seen.setdefault(tuple(words[j:j + 20]), (i, j)) != (i, j):
                gone.update(range(j, j + 20))
        want[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    found = remove_repeated_passages(docs)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found.collect()} == want
    assert found.select("rest.slot").distinct().count() == 1


def test_quality(docs, rows):
    want = {}
    for i, text, *_ in rows:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[j:j + 8]) for j in range(len(words) - 7))
        repeated = {k for j in range(len(words) - 7) if windows[tuple(words[j:j + 8])] > 1 for k in range(j, j + 8)}
        want[i] = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
                   len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    found = quality(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found} == want
    assert not any(r.kept and r.base_failed for r in found)


def test_quality_rejects_markup_remains(spark):
    rng = random.Random(3)
    prose = [" ".join(rng.choices(["the", "of", "and", "to", "house", "river", "walks", "green"], k=120)) for _ in range(30)]
    rows = list(enumerate(prose)) + [(99, " | ".join(f"Cell{i} ### $$$" for i in range(80)))]
    found = quality(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' as lang")).collect()
    assert {r.doc_id for r in found if not r.kept} == {99}


@pytest.mark.parametrize("inline", [200, 0])
def test_url_rules_reach_aliases(spark, monkeypatch, inline):
    monkeypatch.setattr("paysentry.llm.url_rules.INLINE_RULES", inline)
    pages = [(1, "https://Shop.Example.com/de/x", None), (2, "http://other.net/a", "<link rel='canonical' href='https://shop.example"
              ".com/de/x'>"), (3, "http://other.net/a#top", ""), (4, "nonsense", ""), (5, None, None),
             (6, "http://free.org/b?q=1", "<meta http-equiv=refresh content='0; url=http://shop.example.com/de/y'>"),
             (7, "http://shop.example.com/de/y", ""), (8, "http://else.net/", "<link href='http://free.org/b?q=1' rel=canonical>"),
             (8, "http://else.net/", None)]
    rules = spark.createDataFrame([("block", "com", "/de/"), ("allow", "org", "/")], "action string, rule_host string, "
                                                                                      "rule_path string")
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert sorted((r.page_id, r.host, r.rule, r.verdict) for r in found if r.page_id != 8) == [
        (1, "shop.example.com", "com/de/", "block"), (2, "other.net", None, "block"), (3, "other.net", None, "block"),
        (4, "", None, "allow"), (5, "", None, "allow"), (6, "free.org", "org/", "allow"),
        (7, "shop.example.com", "com/de/", "block")]
    assert [r.verdict for r in found if r.page_id == 8] == ["allow", "allow"]


def test_pack(docs, rows):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = pack(docs).toPandas().sort_values(["doc_id", "piece"])
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = found[found.doc_id == i]
        assert b"".join(own.ids) == np.array(ids, "<u4").tobytes()
        assert [zlib.crc32(x) for x in own.ids] == own.ids_crc32.tolist()
        assert (own.length.iloc[1:] == 1024).all()
    found = found.sort_values(["sequence_id", "offset"])
    assert (found.groupby("sequence_id").length.cumsum() - found.length == found.offset).all()
    assert found.groupby("sequence_id").length.sum().max() <= 1024
    # No packing does with less: beside the pieces over half a sequence, those from some length on need room of their own.
    lengths = found.length
    least = max((lengths > 512).sum() + max(0, -(-(lengths[(lengths >= k) & (lengths <= 512)].sum() - (
        1024 - lengths[(lengths > 512) & (lengths <= 1024 - k)]).sum()) // 1024)) for k in range(1, 513))
    assert found.sequence_id.nunique() <= least + 1


def test_pack_encodes_added_tokens_and_long_white_space(spark):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made up for the test: a stray end mark, and white space as damaged files have it.
    texts = ["one <|endoftext|> two", "<|endoftext|>", "a" + " " * 1_200_000 + "b", "a" + "\n" * 1_200_000]
    found = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas()
    for i, text in enumerate(texts):
        own = found[found.doc_id == i].sort_values("piece")
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert b"".join(own.ids) == np.array(ids, "<u4").tobytes()


def test_mix(docs, rows):
    found = mix(docs, cyclic_weights(docs)).toPandas()
    assert len(found) == len(rows) and (found.taken <= 3 * found["size"]).all()
    groups = found.groupby("source", dropna=False)
    targets = groups.target.first()
    assert abs(targets.sum() - found["size"].sum()) < 1e-6
    assert ((groups.taken.sum() - targets).abs() <= found["size"].max()).all()
    again = mix(docs.repartition(3), cyclic_weights(docs)).toPandas()
    assert found.set_index("doc_id").taken.to_dict() == again.set_index("doc_id").taken.to_dict()


def test_weights_of_many_sources_need_no_single_task(spark):
    names = [f"site{i:04}" for i in range(1000)] + [None]
    weights = cyclic_weights(spark.createDataFrame([(n,) for n in names[::-1] * 2], "source string"))
    assert {r.source: r.weight for r in weights.collect()} == {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    assert not re.search(r"windowspecdefinition\(source", weights._jdf.queryExecution().optimizedPlan().toString())


def test_fingerprints(docs, rows):
    found = {r.doc_id: r for r in fingerprint_neighbours(docs).collect()}
    ordered = sorted(rows)
    for (i, text, *_), (_, following, *_) in zip(ordered, ordered[1:] + ordered[:1]):
        text, following = text or "", following or ""
        k = len(text) // 4
        edited = text[: len(text) - k] + following[:k]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(text) and 0 <= found[i].near_next <= 1
        assert len(text) < 1000 or found[i].near_edited > 0.5


def test_licences(spark):
    notice = TEMPLATES["MIT"][1]
    rows = [(1, "Prose.\n" + notice.upper().replace(" ", "  ") + "\nmore"), (2, notice[:80]), (3, None), (4, "")]
    found = {r.doc_id: r.licences for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: [], 3: [], 4: []}


def test_main_text(spark):
    menu = "Home News Sport Weather Travel Food Music Archive Contact"
    pages = [(1, "http://a.b/1", "<nav>x</nav><article><h1>T &amp; U</h1><p>one <b>t</b>wo<p>three<form>no</form>"
                                 "<div class='comments'>no</div></article><footer>f</footer>")]
    pages += [(i, f"http://c.d/{i}", f"<body><div>{menu}</div><p>own{i} text</p>") for i in range(2, 7)] + [(9, None, None)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
             .collect()}
    assert found == {1: "T & U one two three", 9: ""} | {i: f"own{i} text" for i in range(2, 7)}


@pytest.mark.parametrize("page", [
    "<body class='home no-sidebar'><p>text</p></body>", "<body class='menu sidebar hidden'><p>text</p></body>",
    "<div class='has-comments right-sidebar'><p>text</p></div>", "<div class=menu-open><article class=related>text</article></div>",
    "<div class='sidebar'><div id=menu><main>text</main></div></div><div class='sidebar'>no</div>",
    "<article>text<div class='big comments'>no<p>no</div></article>", "<p>text <span class=ad>no</span></p>"])
def test_classes_drop_no_main_text(page):
    inside, outside = blocks(page)
    assert inside + outside == ["text"]


def test_what_few_pages_of_a_large_host_repeat_is_found(spark):
    menu = "Home News Sport Weather Travel Food Music Archive Contact"
    filler = "<!--" + "x" * 500_000 + "-->"  # many megabytes of pages, of which three have the menu
    pages = [(i, f"http://c.d/{i}", f"<div>{menu if i % 40 == 0 else ''}</div><p>own{i} text</p>{filler}") for i in range(120)]
    found = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"own{i} text" for i in range(120)}


def test_sharding_moves_few_documents(docs, rows):
    names = [f"n{i}" for i in range(8)]
    before, after = slot_owners(names), slot_owners(names[:-1])
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if b != 7 and a != 7) < 0.1 * len(before)
    placed = place(docs, names)
    assert placed.count() == len(rows) and placed.columns.count("slot") == 1


@pytest.mark.parametrize("page", [
    "<body><article>Story</article><div class='comments-area'><article class='comment-body'>So true</article></div></body>",
    "<article>Story</article><section class='related-posts'><article>Read this too</article></section>",
    "<article>Story<ol class='comment-list'><li>First!</li></ol></article><div id='sidebar-right'>Tags</div>",
    "<div class='sidebar-left social'><article>Story</article></div><div class='comments'><article>Nice</article></div>",
    "<main>Story</main><div class='ad-slot'>Buy</div><div class='cookie-bar'>We use cookies</div>",
    "<main><article class='comments'>Story</article></main>"])
def test_comments_and_teasers_are_no_main_text(page):
    assert blocks(page)[0] == ["Story"]


def test_fingerprints_without_ids(spark):
    rows = [(None if i % 2 else i, f"text number {i} " * 9) for i in range(40)]
    found = fingerprint_neighbours(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted(r.n_chars for r in found) == sorted(len(t) for _, t in rows)
    assert sum(r.doc_id is None for r in found) == 20
