"""Main text of web pages, without what a site repeats around it.

Markup tells part of the answer: scripts, menus, forms and the like are dropped, and a marked article is the main text. What
no markup explains is judged against all other pages of its host: runs of words that stand on several of them are the site's own
and go, the others stay.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm.storage import map_arrow, settle
from paysentry.llm.url_rules import host_of
from paysentry.llm.words import word_blocks

#: Elements whose content is never main text.
DROPPED = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "form", "button", "select",
           "textarea", "iframe", "svg", "object", "dialog", "menu"}
#: Whole names in a class, id or role that mark an element as something else than main text. Parts of names don't: a page of
#: class ``no-sidebar`` is no sidebar.
MARKS = re.compile(r"(?:^|\s)(?:ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|newsletter|"
                   r"subscribe|popup|modal|sidebar|menu|navbar|navigation|breadcrumbs?|comments?|disqus|share|social|related|"
                   r"complementary|contentinfo|hidden|cookie-(?:banner|consent|notice)|(?:main|nav|site)-menu|"
                   r"comments-area|comment-?list|comment-(?:body|respond|section|thread)|disqus_thread|related-(?:posts|articles|stories)|"
                   r"sidebar-(?:left|right|primary|secondary)|ad-(?:banner|container|slot|unit|wrapper)|cookie-(?:bar|popup)|"
                   r"(?:share|social)-(?:buttons|links))(?:$|\s)", re.I)
#: Elements that no class drops.
KEPT = {"html", "body"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s",
          "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "del"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(?:script|style)\b.*?(?:</(?:script|style)\s*>|$)|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|"
                   r"'[^']*'|[^'\">])*)(?:>|$)|<[!?/][^>]*(?:>|$)", re.S | re.I)
ATTRIBUTE = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
#: A run of so many words on so many different pages of a host is the site's own.
RUN_WORDS, RUN_PAGES = 8, 3


def _marked(around: list | None) -> bool:
    """Whether any of the marked elements around a text still counts."""
    while around:
        if around[0]:
            return True
        around = around[1]
    return False


def blocks(page: str) -> tuple[list[str], list[str]]:
    """Texts of the blocks inside articles, and of those outside; menus, scripts, comments and so on are in neither.

    Readers' comments and teasers are often articles too, inside an element that a class marks as such. Where every article of
    a page is marked, the first one is the main text, whatever the classes around it say."""
    read: list[tuple[bool, list[tuple[list, str]]]] = []  # of each block, whether it is in an article, and its texts
    text: list[tuple[list, str]] = []
    # Name, dropped, in an article, and the marked elements around: [marked, the next one further out]. Whether a marked
    # element holds the only article shows at the end, so its text is read and dropped then.
    open_tags: list[tuple[str, bool, bool, list]] = [("", False, False, [False, None])]
    articles: dict[str, list[list]] = {"article": [], "main": []}
    at = 0

    def close():
        nonlocal text
        if text:
            read.append((open_tags[-1][2], text))
            text = []

    for tag in TOKEN.finditer(page):
        if not open_tags[-1][1]:
            text.append((open_tags[-1][3], page[at: tag.start()]))
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        if tag[1]:
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == name:
                    del open_tags[i:]
                    break
        elif name not in VOID and not tag[3].endswith("/"):
            _, dropped, main, around = open_tags[-1]
            marks = " ".join("".join(m) for m in ATTRIBUTE.findall(tag[3])) if tag[3] else ""
            # A header belongs to the site unless it heads the article.
            dropped = (dropped or name in DROPPED or name == "header" and not main
                       or bool(tag[3] and HIDDEN.search(tag[3]) and HIDDEN.search(ATTRIBUTE.sub("", tag[3]))))
            if name not in KEPT and marks and MARKS.search(marks):
                around = [True, around]
            if name in articles and not dropped:
                articles[name].append(around)
            if name == "p" and open_tags[-1][0] == "p":
                open_tags.pop()
            open_tags.append((name, dropped, main or name in ("article", "main") or "role=\"main\"" in tag[3], around))
    if not open_tags[-1][1]:
        text.append((open_tags[-1][3], page[at:]))
    close()
    candidates = articles["article"] or articles["main"]
    if all(_marked(around) for around in candidates):
        around = candidates[0] if candidates else None
        while around:
            around[0], around = False, around[1]
    found: tuple[list[str], list[str]] = ([], [])
    for main, texts in read:
        joined = " ".join(html.unescape("".join(t for around, t in texts if not _marked(around))).split())
        if joined:
            found[not main].append(joined)
    return found


def _parse(batches):
    for batch in batches:
        inside, outside = [], []
        for page in batch.column("html").to_pylist():
            a, b = blocks(page or "")
            inside.append(" ".join(a))
            outside.append(" ".join(b))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("page_id", "url", "host")), pa.array(inside, pa.string()),
             pa.array(outside, pa.string())], names=["page_id", "url", "host", "text", "rest"])


def _runs(batches):
    """Every run of RUN_WORDS words in ``rest``: host, the words' hash as a whole, the run's hash and its first word."""
    for batch in batches:
        for block in word_blocks(batch.column("rest")):
            at, hashes = block.windows(RUN_WORDS)
            owner = np.searchsorted(block.first, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("host").take(pa.array(owner + block.rows.start)), pa.array(block.whole().view(np.int64)[owner]),
                 pa.array(hashes.view(np.int64)), pa.array(at - block.first[owner])], names=["host", "words", "run", "at"])


def _name_words(batches):
    """Add the hash of the words of ``rest``."""
    for batch in batches:
        words = [block.whole().view(np.int64) for block in word_blocks(batch.column("rest"))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(words) if words else [], pa.int64())],
                                         names=[*batch.schema.names, "words"])


def _without_runs(batches):
    for batch in batches:
        texts = []
        for rest, starts in zip(batch.column("rest").to_pylist(), batch.column("starts").to_pylist()):
            words = rest.split(" ")
            gone = np.zeros(len(words) + 1, np.int64)
            starts = np.array(starts or [], np.int64)
            gone[starts] += 1
            gone[starts + RUN_WORDS] -= 1
            texts.append(" ".join(w for w, g in zip(words, np.cumsum(gone)) if not g))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: page_id, url, text (empty if there is none) and n_chars.

    pages: page_id, url and html; other columns are ignored. Character references are decoded, white space within a block
    becomes one space, and blocks are joined by one space. The text of a marked article is kept whole, also where other pages
    have the same. Pages without one lose the runs of RUN_WORDS words that RUN_PAGES or more different pages of their host have
    outside articles; copies of a page are one page. A null page is empty; pages without a host are compared with one another.
    Every row gives one row; no pages give no rows.
    """
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    parsed = map_arrow(pages, _parse, "page_id long, url string, host string, text string, rest string")
    outside = parsed.where("rest <> ''").selectExpr("page_id", "url", "host", "text = '' as unmarked", "rest")
    outside = settle(map_arrow(outside, _name_words, "page_id long, url string, host string, unmarked boolean, rest string, "
                                                     "words long"))
    # Only pages without an article need their neighbours.
    unmarked = outside.where("unmarked")
    neighbours = outside.join(unmarked.select("host").distinct(), "host", "left_semi")
    run_schema = "host string, words long, run long, at long"
    repeated = (map_arrow(neighbours.select("host", "rest"), _runs, run_schema).groupBy("host", "run")
                .agg(F.count_distinct("words").alias("pages")).where(F.col("pages") >= RUN_PAGES).select("host", "run"))
    own = map_arrow(unmarked.dropDuplicates(["host", "words"]).select("host", "rest"), _runs, run_schema)
    starts = own.join(repeated, ["host", "run"]).groupBy("host", "words").agg(F.collect_list("at").alias("starts"))
    judged = map_arrow(unmarked.join(starts, ["host", "words"], "left").select("page_id", "url", "rest", "starts"), _without_runs,
                       "page_id long, url string, text string")
    whole = parsed.where("text <> '' or rest = ''").select("page_id", "url", "text")
    return whole.union(judged).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark, tables_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
