"""Phrases whose words keep together more than their own counts explain.

Every pair of words that stand side by side keys a stripe: a counter of the
words that come next, or of the end of the piece. Stripes from all texts are
merged entry by entry. One merged stripe then holds how often the pair occurs
(its total), how often each phrase of three words does (its entries) and the
most frequent phrase that starts with the pair (its largest entry).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm import tables
from courtside.llm.tokens import LOWER, mix, pieces, prefix_hashes, span_hashes, text_of, word_spans

LEAST, KEPT, COVERED = 10, 2_000, 50
#: Word places that a task gathers before it hands its counts on, and those of one merging step.
GATHERED, MERGED = 800_000, 1_000_000
#: Next to a pair, the end of a piece counts as a word of this hash.
END = np.uint64(0)
#: Stripes as they are sent: both words of each pair, its number of entries, and next words with their counts.
STRIPES = {"first": np.uint64, "second": np.uint64, "sizes": np.uint32, "nexts": np.uint64, "times": np.uint32}

_BYTES = np.arange(256)
_CUTS = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
_WORDS = ~(_CUTS | (_BYTES == 32) | (_BYTES == 9))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Lower-cased bytes, spans and hashes of words, each word's language, and where a next word follows in its piece."""
    for rows, data, offsets, _ in pieces(batches, _CUTS):
        data = LOWER[data]
        starts, ends, firsts = word_spans(data, offsets, _WORDS)
        if not len(starts):
            continue
        text = text_of(firsts)
        langs = rows.column("lang").dictionary_encode()
        names = langs.dictionary.to_pylist()
        salt = np.array([hash_of(name) for name in names], np.uint64)
        lang = np.asarray(langs.indices)[text]
        piece = np.cumsum(_CUTS[data], dtype=np.int32)[starts]
        joined = np.append((text[1:] == text[:-1]) & (piece[1:] == piece[:-1]), False)
        words = np.maximum(mix(span_hashes(prefix_hashes(data), starts, ends) * np.uint64(3) + salt[lang]), np.uint64(1))
        yield data, starts, ends, words, lang, names, joined


def hash_of(text: str) -> np.uint64:
    data = np.frombuffer(text.encode(), np.uint8)
    return span_hashes(prefix_hashes(data), np.array([0]), np.array([len(data)]))[0]


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans as an Arrow string column."""
    sizes = ends - starts
    offsets = np.append(0, np.cumsum(sizes))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])).cast(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for data, starts, ends, words, lang, names, _ in _words(batches):
        found, first, times = np.unique(words, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([
            pa.DictionaryArray.from_arrays(pa.array(lang[first]), pa.array(names, pa.string())).cast(pa.string()),
            _gather(data, starts[first], ends[first]), pa.array(found.view(np.int64)), pa.array(times)], ["lang", "word", "id", "f"])
        # A row without a word holds the number of all words.
        sizes = np.bincount(lang, minlength=len(names))
        yield pa.RecordBatch.from_pydict({"lang": pa.array(names, pa.string()), "word": pa.nulls(len(names), pa.string()), "id": np.zeros(len(names), np.int64), "f": sizes})


def _merged(first: np.ndarray, second: np.ndarray, third: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Entries of stripes with equal ones added up, each pair's side by side, and where each pair starts."""
    pair = _pair(first, second)
    whole = mix(pair ^ mix(third))
    order = np.argsort(whole)
    whole = whole[order]
    new = np.flatnonzero(np.append(True, whole[1:] != whole[:-1]))
    times, order = np.add.reduceat(times[order], new), order[new]
    by_pair = np.argsort(pair[order])
    times, order = times[by_pair], order[by_pair]
    pair = pair[order]
    return first[order], second[order], third[order], times, np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


def _stripe_sender(buckets: int, common: np.ndarray, slices: np.ndarray):
    """Count next words of pairs and deal the stripes to buckets.

    `common` holds the ids, in order, of words so frequent that a pair of two
    of them may fill more than a bucket; `slices` says over how many.
    """
    def parts(words: np.ndarray) -> np.ndarray:
        if not len(common):
            return np.ones(len(words), np.uint64)
        at = np.minimum(np.searchsorted(common, words), len(common) - 1)
        return np.where(common[at] == words, slices[at], np.uint64(1))

    def send(held: list[tuple]) -> pa.RecordBatch:
        first, second, third = (np.concatenate(x) for x in zip(*held, strict=True))
        first, second, third, times, heads = _merged(first, second, third, np.ones(len(first), np.int64))
        split = np.repeat(np.minimum(parts(first[heads]), parts(second[heads])), np.diff(np.append(heads, len(first))))
        bucket = (mix(_pair(first, second) + mix(third) % split) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        first, second, third, times, bucket = first[order], second[order], third[order], times[order], bucket[order]
        cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
        new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
        new[cuts[:-1]] = True
        columns = [[], [], [], [], []]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            at = np.flatnonzero(new[a:b])
            stripes = first[a:b][at], second[a:b][at], np.diff(np.append(at, b - a)).astype(np.uint32), third[a:b], times[a:b].astype(np.uint32)
            for column, values in zip(columns, stripes, strict=True):
                column.append(values.tobytes())
        return pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]]), *(pa.array(c, pa.binary()) for c in columns)], ["bucket", *STRIPES])

    def run(batches):
        held, size = [], 0
        for *_, words, _, _, joined in _words(batches):
            at = np.flatnonzero(joined)
            after = np.where(joined, np.append(words[1:], END), END)
            held.append((words[at], after[at], after[at + 1]))
            size += len(at)
            if size >= GATHERED:
                yield send(held)
                held, size = [], 0
        if size:
            yield send(held)

    return run


def _stripe_merger(least: int, common: np.ndarray):
    """Frequent phrases of a bucket: pairs (w3 is 0) with their totals and largest entries, and entries.

    Pairs of two common words give the parts of their totals, however small.
    """
    def run(bucket: pa.Table) -> pa.Table:
        held = []
        for row in zip(*(bucket.column(c) for c in STRIPES), strict=True):
            first, second, sizes, third, times = (np.frombuffer(x.as_py(), kind) for x, kind in zip(row, STRIPES.values(), strict=True))
            held.append((np.repeat(first, sizes), np.repeat(second, sizes), third, times.astype(np.int64)))
        first, second, third, times, heads = _merged(*(np.concatenate(x) for x in zip(*held, strict=True)))
        totals = np.add.reduceat(times, heads)
        longest = np.maximum.reduceat(np.where(third == END, 0, times), heads)
        sliced = np.isin(first[heads], common) & np.isin(second[heads], common)
        pairs, entries = np.flatnonzero((totals >= least) | sliced), np.flatnonzero((times >= least) & (third != END))
        at = np.append(heads[pairs], entries)
        found = [x.view(np.int64) for x in (first[at], second[at], np.append(np.zeros(len(pairs), np.uint64), third[entries]))]
        return pa.table([*found, np.append(totals[pairs], times[entries]), np.append(longest[pairs], np.zeros(len(entries), np.int64))], ["w1", "w2", "w3", "f", "longer"])

    return run


def _score(left: str, right: str) -> str:
    wide = lambda c: f"cast({c} as decimal(16,0))"
    return f"({wide('a')} * {wide('a')} * 1000000) div ({wide(left)} * {wide(right)})"


def collocations(documents: DataFrame, least: int = LEAST, kept: int = KEPT, covered: int = COVERED) -> DataFrame:
    """Best-scoring phrases of two or three words of each language.

    Takes documents (text, lang); other columns are ignored, a null language
    is `und`, and repeated rows count each time. Texts are lower-cased (A-Z)
    and cut into pieces at punctuation and line ends; phrases lie within a
    piece. A phrase that occurs `least` times or more is cut in two where
    that scores lowest: 1000000 a^2 / (l r), rounded down, with the counts of
    the phrase and its parts. Phrases that lie in a longer frequent one for
    `covered` percent of their occurrences or more go. Returns the first
    `kept` of each language by score, count and spelling: (lang, rank,
    phrase, a, l, r, n, score), n being all words of the language. Null,
    empty and wordless texts add nothing. Counts must stay below 10**16; a
    word is told by a 64-bit hash.
    """
    texts = documents.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    counted = texts.mapInArrow(_count_words, "lang string, word string, id long, f long").groupBy("lang", "word", "id").agg(F.sum("f").alias("f"))
    counted = tables.settled(counted.where((F.col("f") >= least) | F.col("word").isNull()), "words")
    sizes = counted.where("word is null").select("lang", F.col("f").alias("n"))
    words = counted.where("word is not null")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    # At most one word for each bucket can be this frequent.
    often = sorted((r.id % (1 << 64), -(-r.f // MERGED)) for r in words.where(F.col("f") > MERGED).select("id", "f").toLocalIterator())
    common, slices = np.array([k for k, _ in often], np.uint64), np.array([k for _, k in often], np.uint64)
    buckets = -(-total // MERGED) or 1
    stripes = texts.mapInArrow(_stripe_sender(buckets, common, slices), "bucket long, " + ", ".join(f"{c} binary" for c in STRIPES))
    merged = stripes.groupBy("bucket").applyInArrow(_stripe_merger(least, common), "w1 long, w2 long, w3 long, f long, longer long")
    frequent = tables.settled(merged.groupBy("w1", "w2", "w3").agg(F.sum("f").alias("f"), F.max("longer").alias("longer")).where(F.col("f") >= least), "phrases")

    pairs, triples = frequent.where("w3 = 0").drop("w3"), frequent.where("w3 <> 0").drop("longer")
    word = lambda k: words.select(F.col("id").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("f").alias(f"f{k}"))
    ending = triples.groupBy(F.col("w2").alias("w1"), F.col("w3").alias("w2")).agg(F.max("f").alias("ending"))
    two = (pairs.join(ending, ["w1", "w2"], "left").withColumnRenamed("f", "a")
           .where(f"coalesce(100 * greatest(if(longer >= {least}, longer, 0), ending), 0) < {covered} * a")
           .join(word(1), "w1").join(word(2), "w2")
           .selectExpr("w1", "concat_ws(' ', word1, word2) as phrase", "a", "f1 as l", "f2 as r", f"{_score('f1', 'f2')} as score"))
    part = lambda a, b: pairs.select(F.col("w1").alias(f"w{a}"), F.col("w2").alias(f"w{b}"), F.col("f").alias(f"f{a}{b}"))
    three = (triples.withColumnRenamed("f", "a").join(part(1, 2), ["w1", "w2"]).join(part(2, 3), ["w2", "w3"]).join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
             .selectExpr("*", f"{_score('f1', 'f23')} as s1", f"{_score('f12', 'f3')} as s2")
             .selectExpr("w1", "concat_ws(' ', word1, word2, word3) as phrase", "a", "if(s1 <= s2, f1, f12) as l", "if(s1 <= s2, f23, f3) as r", "least(s1, s2) as score"))
    scored = two.unionByName(three).join(words.select(F.col("id").alias("w1"), "lang"), "w1")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)
    return best.join(F.broadcast(sizes), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language in the documents table."""
    return collocations(tables.read(spark, data_dir, "documents"))
