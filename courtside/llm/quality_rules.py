"""Rule-based quality filter: how far a text's make-up is from its language.

Besides counts of repetition and symbols, each document gets two histograms:
its characters by class, and how often the commonest words of its language
occur. Both are compared with the language's average over the corpus by
Jensen-Shannon divergence. Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import tables

#: The commonest words of a few languages; other languages are judged by characters only.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not this are or from at which but an",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il avec",
}
#: Character classes, each counted in what the ones before it have left.
CLASSES = (r"\\p{Ll}+", r"\\s+", r"\\p{Lu}+", r"[.,;:!?\'\"()-]+", r"\\p{Nd}+")
#: Divergences, in bits from 0 to 1, above which a text is rejected. A word histogram of n words
#: strays from its source by chance in proportion to 1 / n, which is allowed on top.
CHARACTERS_APART, WORDS_APART, WORDS_CHANCE = 0.06, 0.03, 6.0
#: Fewest words for a verdict.
LEAST_WORDS = 50

_SPACE = r"[\\x20\\x09-\\x0D]+"


def _let(value: str, name: str, body: str) -> str:
    """SQL that computes `value` once and uses it in `body` under a name."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_words() -> str:
    """Words in three-word windows that a text has twice or more, from `words`."""
    hashes = _let("transform(words, w -> xxhash64(w))", "h",
                  "transform(slice(h, 1, greatest(0, size(h) - 2)), (a, i) -> named_struct('g', xxhash64(a, h[i + 1], h[i + 2]), 'i', i))")
    alike = _let(f"sort_array({hashes})", "s", "filter(s, (x, k) -> x.g <=> get(s, k - 1).g or x.g <=> get(s, k + 1).g)")
    places = f"sort_array(transform({alike}, x -> x.i))"
    return f"aggregate({places}, named_struct('upto', 0, 'n', 0L), (a, i) -> named_struct('upto', i + 3, 'n', a.n + i + 3 - greatest(i, a.upto)), a -> a.n)"


def _class_counts() -> str:
    """Characters of each class and the rest, as an array."""
    counts = []
    for k in range(len(CLASSES)):
        counts.append(f"length(c{k}) - length(c{k + 1})")
    body = f"array({', '.join(counts)}, length(c{len(CLASSES)}))"
    for k in reversed(range(len(CLASSES))):
        body = _let(f"regexp_replace(c{k}, '{CLASSES[k]}', '')", f"c{k + 1}", body)
    return _let("text", "c0", body)


def _word_counts() -> str:
    """Occurrences of each common word of the language, then all other words."""
    lists = " ".join(f"when '{lang}' then array({', '.join(repr(w) for w in words.split())})" for lang, words in COMMON_WORDS.items())
    every = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
    found = f"filter(transform(words, w -> lower(w)), w -> w in ({', '.join(map(repr, every))}))"
    counts = _let(f"case lang {lists} end", "list", _let(found, "f", "transform(list, k -> size(f) - size(array_remove(f, k)))"))
    return _let(counts, "n", "concat(n, array(size(words) - aggregate(n, 0, (a, x) -> a + x)))")


def _shares(counts: str) -> Column:
    return F.expr(_let(f"aggregate({counts}, 0L, (a, x) -> a + x)", "total", f"transform({counts}, x -> x / nullif(total, 0))"))


def divergence(p: str, q: str) -> Column:
    """Jensen-Shannon divergence in bits of two arrays of shares; null if either is."""
    part = lambda x: f"if(z.{x} > 0, z.{x} * log2(2 * z.{x} / (z.p + z.q)), 0D)"
    return F.expr(f"aggregate(zip_with({p}, {q}, (a, b) -> named_struct('p', a, 'q', b)), 0D, (s, z) -> s + ({part('p')} + {part('q')}) / 2)")


def measure(documents: DataFrame) -> DataFrame:
    """Counts and histograms of each whole text: one row for each of `documents`."""
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("lang").cast("string").alias("lang"))
    lines = f"filter(split(text, '\\n'), x -> x rlike '[^{_SPACE[1:-2]}]')"
    values = {
        "n_words": "size(words)",
        "word_chars": "aggregate(words, 0L, (a, w) -> a + length(w))",
        "n_symbols": "length(regexp_replace(text, '[^#*$%&|<>]+', ''))",
        "n_dup_lines": _let(lines, "x", "size(x) - size(array_distinct(x))"),
        "n_repeat_words": _repeated_words(),
        "chars": _class_counts(),
        "common": _word_counts(),
    }
    inner = "named_struct(" + ", ".join(f"'{k}', {v}" for k, v in values.items()) + ")"
    found = texts.select("doc_id", "lang", F.expr(_let(f"filter(split(text, '{_SPACE}'), w -> w != '')", "words", inner)).alias("m")).select("doc_id", "lang", "m.*")
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", "lang", *(F.col(c).cast("long").alias(c) for c in longs), _shares("chars").alias("chars"), _shares("common").alias("common"))


def judge(measured: DataFrame) -> DataFrame:
    """Add base_failed, chars_apart, words_apart and kept to rows of `measure`.

    The language references are the mean histograms of its texts that have
    enough words. base_failed: under 50 words, or more than half of the words
    in repeated three-word windows. Texts of a null language are compared with
    each other. The histograms are dropped.
    """
    averages = lambda name, n: F.when(F.avg(F.col(name)[0]).isNotNull(), F.array(*(F.avg(F.col(name)[k]) for k in range(n)))).alias(f"usual_{name}")
    long_enough = measured.where(F.col("n_words") >= LEAST_WORDS)
    usual = long_enough.groupBy(F.col("lang").alias("usual_lang")).agg(averages("chars", len(CLASSES) + 1), averages("common", 1 + max(len(w.split()) for w in COMMON_WORDS.values())))
    usual = tables.settled(usual, "language-profiles")
    compared = measured.join(tables.small(usual, usual.count()), F.col("lang").eqNullSafe(F.col("usual_lang")), "left")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = compared.withColumns({"base_failed": failed, "chars_apart": divergence("chars", "usual_chars"), "words_apart": divergence("common", "usual_common")})
    # Texts under LEAST_WORDS fail already, so none is judged by a histogram of a few words.
    far = F.coalesce(F.col("chars_apart") > CHARACTERS_APART, F.lit(False)) | F.coalesce(F.col("words_apart") > WORDS_APART + WORDS_CHANCE / F.col("n_words"), F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~far).drop("chars", "common", "usual_lang", "usual_chars", "usual_common")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    measured = tables.settled(measure(tables.read(spark, data_dir, "documents")), "quality-measures")
    return judge(measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "chars_apart", "words_apart")
