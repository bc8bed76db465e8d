"""Quality rules for documents: repetition counts and distance from what is usual in the document's language.

Tables, markup remains, shouting and keyword lists use other characters and fewer function words than prose. Each document
is compared with its language in two histograms, one of character classes and one of common words, by the Jensen-Shannon
distance. Everything is a column expression: one pass measures the documents, and a second one over the measures judges
them. Texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.storage import set_apart, settle

#: White space between words, inside a character class.
SPACE = "\\x20\\x09-\\x0D"
#: Character classes of the first histogram; all other characters form one more class.
CHARACTER_CLASSES = (f"[{SPACE}]", "[#*$%&|<>]", "\\p{Lu}", "[0-9]", "[.,;:!?'\"()-]")
#: Very common words of each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "nicht", "ein"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "que", "est", "pour"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"),
}
#: Stands for every other language and for none; such documents have no common words.
ANY = ""


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Maximal runs of other characters than the space and 0x09-0x0D."""
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def language(lang: Column) -> Column:
    return F.when(lang.isin(*COMMON_WORDS), lang).otherwise(F.lit(ANY))


def class_counts(text: Column) -> Column:
    """Characters of each class, the rest last."""
    counts = [F.regexp_count(text, F.lit(c)) for c in CHARACTER_CLASSES]
    return let(F.array(*counts), lambda n: F.concat(n, F.array(
        F.length(text) - F.aggregate(n, F.lit(0), lambda total, x: total + x))))


def word_counts(found: Column, lang: Column) -> Column:
    """Occurrences of each common word of the language, all other words last."""
    every = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    common = F.lit(None).cast("array<string>")
    for name, ws in COMMON_WORDS.items():
        common = F.when(lang == name, F.array(*map(F.lit, ws))).otherwise(common)
    hits = F.transform(F.filter(found, lambda w: w.isin(every + [w.capitalize() for w in every])), F.lower)
    return let(hits, lambda h: let(F.transform(common, lambda c: F.size(F.filter(h, lambda w: w == c))), lambda n: F.concat(
        n, F.array(F.size(found) - F.aggregate(n, F.lit(0), lambda total, x: total + x)))))


def shares(counts: Column) -> Column:
    return let(counts, lambda n: let(F.aggregate(n, F.lit(0.0), lambda s, x: s + x), lambda t: F.transform(
        n, lambda x: F.when(t > 0, x / t).otherwise(0.0))))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms: 0 for equal ones, 1 for ones without a common entry."""
    def part(x, m):
        return F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2))


def repeated_window_words(found: Column) -> Column:
    """Number of words that lie in windows of eight words which occur twice or more in the document.

    Windows of four words are hashed first; where none repeats, as in most prose, no window of eight does."""
    def doubled(hashes, gap):
        return F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + gap)))

    def covered(fours):
        eights = F.slice(doubled(fours, 4), F.lit(1), F.greatest(F.size(fours) - 7, F.lit(0)))
        ordered = F.sort_array(F.transform(eights, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda o: F.filter(o, lambda x, i: (
            x["h"].eqNullSafe(F.get(o, i - 1)["h"]) | x["h"].eqNullSafe(F.get(o, i + 1)["h"]))))
        return F.aggregate(
            F.sort_array(F.transform(starts, lambda x: x["i"])), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda s, x: F.struct((x + 8).alias("end"), (s["n"] + x + 8 - F.greatest(s["end"], x)).alias("n")),
            lambda s: s["n"])

    return let(doubled(found, 1), lambda twos: let(doubled(twos, 2), lambda fours: F.when(
        F.size(F.array_distinct(fours)) < F.size(fours), covered(fours)).otherwise(0)))


MEASURES = ["n_words", "n_repeat_words", "common_shares", "word_chars", "n_symbols", "class_shares", "n_dup_lines"]


def measure(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Add the counts and the two histograms (as shares) that the rules look at; see ``judge``."""
    text, lang = F.coalesce(F.col(text_col), F.lit("")), language(F.col(lang_col))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    of_words = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_window_words(w).cast("long").alias("n_repeat_words"),
        shares(word_counts(w, lang)).alias("common_shares")))
    of_text = let(class_counts(text), lambda n: F.struct(
        (F.length(text) - n[0]).cast("long").alias("word_chars"), n[1].cast("long").alias("n_symbols"),
        shares(n).alias("class_shares"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines")))
    docs, names = set_apart(docs.drop(*MEASURES), ["_of_words", "_of_text"])
    # A generator is evaluated once per row, however many columns are taken from its result.
    out = docs.select("*", F.inline(F.array(F.struct(of_words.alias("_of_words"), of_text.alias("_of_text")))))
    return out.select("*", "_of_words.*", "_of_text.*").drop("_of_words", "_of_text").withColumnsRenamed(names)


def language_references(measured: DataFrame, lang_col: str = "lang", min_words: int = 50) -> dict:
    """Usual histograms of each known language: the median share of every entry over all documents that are long enough.

    Medians keep a large group of unusual documents, or copies of one, from moving what counts as usual. Returns at most
    one entry per language of COMMON_WORDS and one for all other documents."""
    classes = [F.percentile_approx(F.col("class_shares")[i], 0.5) for i in range(len(CHARACTER_CLASSES) + 1)]
    longest = max(map(len, COMMON_WORDS.values())) + 1
    common = [F.percentile_approx(F.get("common_shares", F.lit(i)), 0.5) for i in range(longest)]
    usual = measured.where(F.col("n_words") >= min_words).groupBy(language(F.col(lang_col)).alias("usual_lang"))
    out = {}
    for row in usual.agg(F.array(*classes).alias("classes"), F.array(*common).alias("common")).collect():
        histograms = ([x for x in row[kind] if x is not None] for kind in ("classes", "common"))
        out[row["usual_lang"]] = tuple([x / (sum(h) or 1) for x in h] for h in histograms)
    return out


def judge(measured: DataFrame, references: dict, lang_col: str = "lang", max_class_distance: float = 0.2,
          max_word_distance: float = 0.3, min_words: int = 20, min_characters: int = 100,
          min_common: int = 50) -> DataFrame:
    """Replace the histograms of ``measure`` by class_distance and word_distance, and add base_failed and kept.

    A document fails the base rules with under ``min_words`` words or over 30% of them in repeated 8-word windows. It is
    also rejected if its character classes or common words are further from its language than allowed. Short documents
    say little about either: under ``min_characters`` characters or ``min_common`` words a distance is null and rejects
    nothing, and so it is for a language without a reference.
    """
    lang = language(F.col(lang_col))

    def distance(shared: str, part: int, enough: Column) -> Column:
        usual = F.lit(None).cast("array<double>")
        for name, histograms in references.items():
            if histograms[part]:
                usual = F.when(lang == name, F.array(*map(F.lit, histograms[part]))).otherwise(usual)
        return F.when(enough, divergence(F.col(shared), usual))

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    usual_enough = ((F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance)
                    & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance))
    return measured.withColumns({
        "class_distance": distance("class_shares", 0, F.col("word_chars") >= min_characters),
        "word_distance": distance("common_shares", 1, F.col("n_words") >= min_common),
    }).withColumns({"base_failed": failed, "kept": ~failed & usual_enough}).drop("class_shares", "common_shares")


def quality(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", drop_text: bool = False) -> DataFrame:
    """Measure and judge documents against what is usual among them.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, class_distance, word_distance, base_failed and kept;
    input columns of these names are replaced and all others stay. Rows are never merged or dropped. A null text counts
    as empty and fails; a null or unknown language is compared with the other documents of that kind by character classes
    only. An empty table gives no rows.
    """
    measured = measure(docs, lang_col, text_col)
    measured = settle(measured.drop(text_col) if drop_text else measured)
    return judge(measured, language_references(measured, lang_col), lang_col)


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every row of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "text")
    return quality(docs, drop_text=True).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")
