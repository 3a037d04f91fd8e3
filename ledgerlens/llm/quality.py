"""Quality rules by distribution divergence, in DataFrame expressions only.

A document's histogram of character classes and its histogram of common words
are compared with those of each language's documents by Jensen-Shannon distance:
prose lies close to one language; symbol tables, shouting and repeated words do
not.  Short texts are judged by the base rules alone, because a short text's
histogram says little.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that separate words.
SPACE = r"\x20\x09-\x0D"

#: Character classes besides lower-case letters and white space, as contents of a
#: Java character class; all other characters make one more.
OTHER_CLASSES = {
    "upper": r"\p{Lu}",
    "digit": r"\p{Nd}",
    "stop": r".,;:?",
    "mark": r"!\"'()\-",
    "symbol": r"#*$%&|<>=/\\_@{}\[\]+~^",
}

#: Frequent function words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was"],
    "de": ["der", "die", "und", "den", "von", "zu", "das", "mit", "ein", "eine", "ist", "nicht"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "est", "pour"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "del", "las", "un", "por", "con"],
}
VOCABULARY = sorted({w for ws in COMMON_WORDS.values() for w in ws})


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text: maximal runs of characters other than white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), lambda w: w != "")


def _characters(text: Column, of: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{of}]+", ""))


def repeated_words(ws: Column, span: int = 5) -> Column:
    """How many words lie in a ``span``-word window that occurs twice or more among ``ws``."""

    def starts_of_repeats(w: Column) -> Column:
        # equal windows are neighbours in sorted order
        placed = F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(w) - span),
            lambda i: F.struct(F.array_join(F.slice(w, i + 1, span), " ").alias("key"), i.alias("start"))))
        same = lambda a, b: F.coalesce(a["key"] == b["key"], F.lit(False))
        return let(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, j: same(x, F.get(p, j + 1)) | same(x, F.get(p, j - 1))), lambda x: x["start"])))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, j: F.least(F.coalesce(F.get(starts, j + 1) - x, F.lit(span)), F.lit(span)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def counted(w: Column) -> Column:
        # most texts repeat no window, which distinct hashes prove
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - span),
                             lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(span)]))
        return F.when(let(hashes, lambda h: F.size(F.array_distinct(h)) == F.size(h)), F.lit(0)).otherwise(
            let(starts_of_repeats(w), covered))

    return let(ws, lambda w: F.when(F.size(w) < span, F.lit(0)).otherwise(counted(w)))


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    return let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))


def class_histogram(text: Column, ws: Column) -> Column:
    """Characters by class: white space, lower case, OTHER_CLASSES, and those of no class."""
    rest = F.regexp_replace(text, f"[\\p{{Ll}}{SPACE}]+", "")
    space = F.length(text) - F.length(F.array_join(ws, ""))
    return let(rest, lambda r: let(
        F.array(*[_characters(r, of) for of in OTHER_CLASSES.values()]),
        lambda c: F.concat(F.array(space, F.length(text) - space - F.length(r)), c,
                           F.array(F.length(r) - F.aggregate(c, F.lit(0), lambda total, x: total + x)))))


def word_histogram(ws: Column) -> Column:
    """Occurrences of each common word, those of all other words last."""
    return let(F.filter(ws, lambda w: w.isin(VOCABULARY)), lambda known: F.concat(
        F.array(*[F.size(known) - F.size(F.array_remove(known, w)) for w in VOCABULARY]),
        F.array(F.size(ws) - F.size(known))))


def language_references(docs: DataFrame) -> dict[str, dict[str, list[float]]]:
    """Both histograms of each language that documents state, summed over all its
    documents: at most one row per language reaches the driver."""
    sizes = {"classes": len(OTHER_CLASSES) + 3, "words": len(VOCABULARY) + 1}
    text = F.col("text")
    both = let(words(text), lambda ws: F.concat(class_histogram(text, ws), word_histogram(ws)))
    rows = (
        docs.where(F.col("lang").isNotNull() & text.isNotNull()).select("lang", both.alias("h"))
        .groupBy("lang").agg(F.array(*[F.sum(F.col("h")[i].cast("double")) for i in range(sum(sizes.values()))]).alias("h"))
        .orderBy("lang").collect()
    )
    cut = sizes["classes"]
    shares = lambda counts: [x / max(sum(counts), 1.0) for x in counts]
    return {r["lang"]: {"classes": shares(r["h"][:cut]), "words": shares(r["h"][cut:])} for r in rows}


def _shares(reference: list[float]) -> Column:
    return F.array(*map(F.lit, reference))


def divergence(histogram: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of a histogram of counts from shares; an empty histogram is at 1."""
    total = F.aggregate(histogram, F.lit(0.0), lambda t, x: t + x)
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    return let(total, lambda n: F.when(n == 0, 1.0).otherwise(F.sqrt(F.greatest(F.lit(0.0), F.aggregate(
        F.zip_with(F.transform(histogram, lambda x: x / n), reference, lambda p, q: part(p, q) + part(q, p)),
        F.lit(0.0), lambda t, x: t + x) / 2))))


def quality(
    docs: DataFrame, max_class_distance: float = 0.25, max_word_distance: float = 0.32, min_words: int = 50,
) -> DataFrame:
    """``docs`` with a struct column ``quality``: the base measures, the distances from
    the nearest language, ``base_failed`` and ``kept``.

    The base rules reject texts under 10 words and texts of which over 20 % of the
    words lie in repeated 5-word windows; so null and empty texts go.  Of the rest,
    a text of ``min_words`` words or more is rejected if its nearest language is
    further than either limit.  The nearest is looked for among the languages with
    COMMON_WORDS; a text that states another language is compared with the characters
    of that language only, since its common words are not known.  Without any reference
    the base rules decide alone.  A column ``quality`` that ``docs``
    has already is replaced; repeated rows are judged alike.
    """
    references = language_references(docs)
    known = [r for lang, r in references.items() if lang in COMMON_WORDS]
    others = {lang: r["classes"] for lang, r in references.items() if lang not in COMMON_WORDS}

    def nearest(histogram: Column, name: str) -> Column:
        def distance(h: Column) -> Column:
            near = F.array_min(F.array(*[divergence(h, _shares(r[name])) for r in known])) if known else F.lit(0.0)
            if not others:
                return near
            own = F.create_map(*[c for lang, r in others.items() for c in (F.lit(lang), _shares(r))])
            far = divergence(h, own[F.col("lang")]) if name == "classes" else F.lit(0.0)
            return F.when(F.col("lang").isin(list(others)), far).otherwise(near)

        return let(histogram, distance)

    def measured(text: Column, ws: Column) -> Column:
        return F.array(*[c.cast("double") for c in (
            F.size(ws),
            F.length(F.array_join(ws, "")),
            _characters(text, "#*$%&|<>"),
            repeated_lines(text),
            repeated_words(ws),
            nearest(class_histogram(text, ws), "classes"),
            nearest(word_histogram(ws), "words"),
        )])

    # one array, read by position: the optimizer would compute a struct once for each field read
    text = F.coalesce(F.col("text"), F.lit(""))
    m = {k: F.col("quality")[i].cast("double" if "distance" in k else "long") for i, k in enumerate(MEASURES)}
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    far = (m["class_distance"] > max_class_distance) | (m["word_distance"] > max_word_distance)
    return docs.withColumn("quality", let(words(text), lambda ws: measured(text, ws))).withColumn("quality", F.struct(
        *[c.alias(k) for k, c in m.items()], failed.alias("base_failed"),
        (~failed & ((m["n_words"] < min_words) | ~far)).alias("kept")))
