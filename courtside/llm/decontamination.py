"""Find benchmark passages inside training documents by winnowing.

Every window of `window` words keeps one fingerprint: the smallest hash among
its grams of `gram` words. A passage that a document shares with a benchmark
item therefore leaves the same fingerprint on both sides, so only documents'
fingerprints are joined. Around each match the join is extended to the whole
windows that chose the fingerprint, which settles exactly what is shared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import tables
from courtside.llm.tokens import LETTERS, chunks, inside_texts, ngram_hashes, text_of, word_hashes

_MARKS = "array<struct<print:long,start:int,size:int,windows:array<long>>>"


def _winnow(words: np.ndarray, firsts: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Window hashes in text order, with the fingerprint that each window chose and its place."""
    whole = ngram_hashes(words, window)
    at = np.flatnonzero(inside_texts(firsts, window)[: len(whole)])
    grams = ngram_hashes(words, gram)
    least = grams[: len(whole)].copy()
    place = np.arange(len(whole))
    for k in range(1, window - gram + 1):
        other = grams[k : k + len(whole)]
        less = other <= least
        least = np.where(less, other, least)
        place[less] = np.flatnonzero(less) + k
    return at, whole[at], least[at], place[at]


def _marks(words: np.ndarray, firsts: np.ndarray, window: int, gram: int, short: list[int]) -> tuple[np.ndarray, ...]:
    """Text, fingerprint, first window, window length and window hashes of every mark."""
    owner = text_of(firsts)
    at, whole, prints, place = _winnow(words, firsts, window, gram)
    new = np.ones(len(at), bool)
    new[1:] = (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)
    head = np.flatnonzero(new)
    parts = [(at[head], prints[head], np.full(len(head), window), np.diff(np.append(head, len(at))), whole)]
    for size in short:
        ok = np.flatnonzero(inside_texts(firsts, size))
        whole = ngram_hashes(words, size)[ok]
        parts.append((ok, whole, np.full(len(ok), size), np.ones(len(ok), np.int64), whole))
    start, prints, sizes, counts, whole = (np.concatenate(x) for x in zip(*parts, strict=True))
    text = owner[start] if len(start) else np.zeros(0, np.int64)
    ends = np.cumsum(counts)
    order = np.argsort(text, kind="stable")
    if len(parts) > 1:
        counts = counts[order]
        take = np.repeat(ends[order] - counts, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        whole = whole[take]
    return text[order], prints[order], start[order] - firsts[text[order]], sizes[order], counts, whole


def _mark_texts(window: int, gram: int, short: list[int], whole_if_short: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            words, firsts = word_hashes(data, offsets, LETTERS)
            counts = np.diff(firsts)
            sizes = sorted(set(counts[(counts > 0) & (counts < window)].tolist())) if whole_if_short else short
            text, prints, start, size, n, whole = _marks(words, firsts, window, gram, sizes)
            if whole_if_short:
                keep = size == np.minimum(window, counts[text])
                whole, text, prints, start, size, n = whole[np.repeat(keep, n)], text[keep], prints[keep], start[keep], size[keep], n[keep]
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(n)).astype(np.int32), pa.array(whole.view(np.int64)))
            marks = pa.StructArray.from_arrays([pa.array(prints.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)), lists], ["print", "start", "size", "windows"])
            marks = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32), marks)
            yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(counts.astype(np.int64)), marks], ["key", "n_words", "marks"])

    return run


def shared_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13, gram: int = 5) -> DataFrame:
    """Words of each document that lie in passages of a benchmark.

    A passage is `window` consecutive words of an item, or a whole item of
    fewer words; words are lower-cased runs of letters, digits and characters
    beyond ASCII. Takes documents (doc_id, text) and benchmark (item_id,
    text); other columns are ignored. Returns one row for each row of
    documents, repeated rows and null ids included: doc_id, n_words, n_hit,
    n_items, items_sha256 and items, the sorted ids as strings. Null and empty
    texts have no words and no hits. Items without an id count as one item
    with an empty id. A column text_key is passed on.
    """
    schema = f"key: {{}}, n_words: long, marks: {_MARKS}".replace(": ", " ")
    items = tables.settled(
        benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("key"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_mark_texts(window, gram, [], True), schema.format("string")).where("n_words > 0")
        .select("key", F.inline("marks")), "benchmark-passages")
    short = sorted(r[0] for r in items.where(F.col("size") < window).select("size").distinct().collect())
    size = items.agg(F.coalesce(F.sum(F.size("windows")), F.lit(0))).first()[0]
    prints = tables.small(items.select("print").distinct().withColumn("known", F.lit(True)), size)
    passages = tables.small(
        items.select("key", "size", F.explode("windows").alias("passage")).groupBy("passage", "size").agg(F.collect_set("key").alias("items")), size)

    kept = [c for c in ("doc_id", "text_key") if c in documents.columns]
    keyed = documents.select(F.struct(F.monotonically_increasing_id().alias("row"), *kept).alias("key"), F.col("text").cast("string").alias("text"))
    key = keyed.schema["key"].dataType.simpleString()
    marked = keyed.mapInArrow(_mark_texts(window, gram, short, False), schema.format(key))
    # The empty mark keeps a row for documents that share nothing.
    marks = marked.select("key", "n_words", F.explode(F.concat(F.expr(f"cast(array(null) as {_MARKS})"), "marks")).alias("m")).select("key", "n_words", "m.*")
    found = marks.join(prints, "print", "left").where("known or print is null")
    windows = found.select("key", "n_words", "size", F.posexplode_outer("windows").alias("step", "passage"), "start")
    hits = windows.join(passages, ["passage", "size"], "left").where("items is not null or size is null")
    spans = F.array_sort(F.collect_set(F.when(F.col("items").isNotNull(), F.struct((F.col("start") + F.col("step")).alias("a"), (F.col("start") + F.col("step") + F.col("size")).alias("b")))))
    by_row = hits.groupBy("key").agg(F.max("n_words").alias("n_words"), spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.expr("aggregate(spans, struct(0 as upto, 0L as n), (s, x) -> struct(greatest(s.upto, x.b) as upto, s.n + greatest(0, x.b - greatest(s.upto, x.a)) as n), s -> s.n)")
    return by_row.select(*(f"key.{c}" for c in kept), "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "items")


def flag_contaminated(passages: DataFrame, least_share: int = 20) -> DataFrame:
    """Add `contaminated`: hit words make up at least one in `least_share`."""
    return passages.withColumn("contaminated", F.expr(f"n_hit > 0 and {least_share} * n_hit >= n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns and repeated rows."""
    keyed = documents.withColumn("text_key", F.xxhash64(F.col("text").cast("string")))
    bad = flag_contaminated(shared_passages(keyed, benchmark)).where("contaminated").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    bad = tables.settled(bad, "contaminated")
    return keyed.join(tables.small(bad, bad.count()), keyed["doc_id"].eqNullSafe(bad["_id"]) & (keyed["text_key"] == bad["_key"]), "left_anti").select(*documents.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark."""
    found = shared_passages(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
    return flag_contaminated(found).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
