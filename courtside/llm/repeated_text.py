"""Remove long byte strings that stand earlier in a corpus, by suffix arrays.

A string of `length` bytes is found wherever it starts. To keep suffix arrays
to texts that can repeat, every such string is given a print: the smallest
hash among its grams, which equal strings share. Only stretches whose print
occurs twice are dealt, by print, to shards. Each shard is sorted as one
suffix array, where equal strings are neighbours, and all but the earliest of
them are marked. Very common prints, as of a shared passage, are dealt by the
bytes around them too, so no shard holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.llm import tables
from courtside.llm.suffix_array import repeats_before, suffix_array
from courtside.llm.tokens import chunks, prefix_hashes, span_hashes

#: Bytes of a gram, and strings that are dealt together around a common print.
GRAM, STEP = 40, 8
#: Uses of a print in one task chunk, and in all, from which it counts as common: its stretches,
#: of some 130 bytes each, would fill a shard.
COMMON_HERE, COMMON = 64, 15_000
#: Stretches that a task remembers to leave out their later copies.
REMEMBERED = 500_000
#: Bytes of stretches for one suffix array.
SHARD_BYTES = 2 << 20


def _prints(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one print: first start, how many, the gram's place, its text and hash, and hash sums."""
    sums = prefix_hashes(data)
    n = len(data) - length + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none.view(np.uint64), sums
    grams = span_hashes(sums, np.arange(len(data) - GRAM + 1), np.arange(GRAM, len(data) + 1))
    # A gram's place goes into the low bits, so the smallest value also says where it is.
    low = np.uint64((1 << 24) - 1)
    least = (grams & ~low) | (np.arange(len(grams), dtype=np.uint64) & low)
    width, span = length - GRAM + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span : width - span + n])
    start = np.arange(n)
    place = start + ((least - start.astype(np.uint64)) & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = start + length <= offsets[1:][text]
    new = np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]))
    head = np.flatnonzero(new & inside)
    size = np.add.reduceat(inside, np.flatnonzero(new))[np.cumsum(new)[head] - 1]
    return head, size, place[head], text[head], grams[place[head]], sums


def _list_prints(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches):
            _, _, _, text, prints, _ = _prints(data, offsets, length)
            kinds, back, often = np.unique(prints, return_inverse=True, return_counts=True)
            common = often >= COMMON_HERE
            key = rows.column("key").to_numpy()[text]
            # Uses of a print that is common here need no counting; one row tells the others.
            spread = np.where(common[back], 1 + (key.view(np.uint64) % np.uint64(1 << 20)).astype(np.int64), 0)
            prints = np.append(prints, kinds[common]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(prints), pa.array(np.append(spread, np.zeros(common.sum(), np.int64)).astype(np.int32)), pa.array(np.append(key, np.zeros(common.sum(), np.int64)), mask=np.append(np.zeros(len(key), bool), np.ones(common.sum(), bool)))],
                ["print", "spread", "key"])

    return run


_STRETCH = "part long, key long, doc_id {}, start int, size int, stretch binary"


def _cut_stretches(length: int) -> Callable:
    """Stretches around repeated prints; copies of one seen earlier in the task are marked at once, without bytes."""
    def run(batches):
        seen: dict[tuple[int, int], tuple] = {}
        for rows, data, offsets in chunks(batches):
            head, size, place, text, prints, sums = _prints(data, offsets, length)
            def among(column: str) -> np.ndarray:
                lists = rows.column(column)
                owner = np.repeat(np.arange(len(lists)), np.nan_to_num(np.array(pc.list_value_length(lists).to_numpy(zero_copy_only=False), float)).astype(int))
                tag = lambda p, t: p ^ (t.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                return np.isin(tag(prints, text), tag(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), owner))

            common = among("common")
            keep = common | among("prints")
            head, size, place, text, prints, common = (x[keep] for x in (head, size, place, text, prints, common))
            # Runs of a common print are cut where the distance to the print passes a multiple of STEP.
            first, last = place - head, place - head - size + 1
            pieces = np.where(common, first // STEP - last // STEP + 1, 1)
            at = np.repeat(np.arange(len(head)), pieces)
            block = first[at] // STEP - (np.arange(len(at)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            far = np.where(common[at], np.minimum(first[at], block * STEP + STEP - 1), first[at])
            near = np.where(common[at], np.maximum(last[at], block * STEP), last[at])
            start, count, text = place[at] - far, far - near + 1, text[at]
            middle = place[at] - block * STEP
            part = prints[at]
            some = np.flatnonzero(common[at])
            part[some] = span_hashes(sums, middle[some], middle[some] + length - STEP + 1)
            whole = span_hashes(sums, start, start + count + length - 1) ^ (far.astype(np.uint64) << np.uint64(32))
            key, ids = rows.column("key").to_numpy()[text], rows.column("doc_id").to_pylist()
            within = (start - offsets[text]).astype(np.int32)
            raw, blobs = data.tobytes(), []
            for k, (p, w, t, s, i, n) in enumerate(zip(part.tolist(), whole.tolist(), text.tolist(), within.tolist(), start.tolist(), count.tolist(), strict=True)):
                mine = (ids[t] is not None, ids[t] if ids[t] is not None else 0, int(key[k]), s)
                if seen.get((p, w), mine) < mine:
                    blobs.append(None)
                else:
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    seen[p, w] = mine
                    blobs.append(raw[i : i + n + length - 1])
            # Marked stretches that follow each other are one.
            done = np.array([b is None for b in blobs], bool)
            new = np.ones(len(done), bool)
            new[1:] = ~(done[1:] & done[:-1] & (text[1:] == text[:-1]) & (start[1:] == start[:-1] + count[:-1]))
            one = np.flatnonzero(new)
            if len(one):
                count, blobs = np.add.reduceat(count, one), [blobs[k] for k in one]
            part, key, text, within = part[one], key[one], text[one], within[one]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.view(np.int64)), pa.array(key), rows.column("doc_id").take(pa.array(text)), pa.array(within), pa.array(count.astype(np.int32)), pa.array(blobs, pa.binary())],
                ["part", "key", "doc_id", "start", "size", "stretch"])

    return run


def _mark_later(length: int) -> Callable:
    """In one shard, runs of starts whose string also starts earlier."""
    def run(table: pa.Table) -> pa.Table:
        known = table.filter(pc.is_null(table["stretch"])).select(["key", "start", "size"])
        table = table.filter(pc.is_valid(table["stretch"]))
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("key", "ascending"), ("start", "ascending")], null_placement="at_start"))
        if table.num_rows < 2:
            return known
        blobs = table["stretch"].to_pylist()
        # Zero bytes part the stretches; a string that crosses one is never looked at.
        text = np.frombuffer(b"\0".join(blobs), np.uint8)
        heads = np.append(0, np.cumsum([len(b) + 1 for b in blobs]))[:-1]
        size = table["size"].to_numpy()
        owned = np.zeros(len(text), bool)
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        starts = np.repeat(heads, size) + within
        owned[starts] = True
        order = suffix_array(text, length)
        order = order[owned[order]]
        alike = repeats_before(text, order, length)
        groups = np.flatnonzero(~alike)
        least = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
        # Stretches lie in document order, so the earliest string of a group has the smallest place; the
        # same string of one document may lie in two stretches, which is no repeat.
        later = np.sort(order[order != least])
        owner = np.searchsorted(heads, later, "right") - 1
        run_heads = np.flatnonzero(np.append(True, (later[1:] != later[:-1] + 1) | (owner[1:] != owner[:-1]))) if len(later) else later
        first = owner[run_heads]
        own = pa.table({"key": table["key"].take(pa.array(first)), "start": pa.array((table["start"].to_numpy()[first] + later[run_heads] - heads[first]).astype(np.int32)), "size": pa.array(np.diff(np.append(run_heads, len(later))).astype(np.int32))})
        return pa.concat_tables([known, own.cast(known.schema)])

    return run


def _drop_spans(column: pa.Array, spans: list) -> tuple[list, list, list]:
    sizes, removed, digests = [], [], []
    for text, cut in zip(column, spans, strict=True):
        raw = (text.as_py() or "").encode()
        kept, at = hashlib.sha256(), 0
        for s in cut or []:
            kept.update(raw[at : s["a"]])
            at = s["b"]
        kept.update(raw[at:])
        sizes.append(len(raw))
        removed.append(sum(s["b"] - s["a"] for s in cut or []))
        digests.append(kept.hexdigest())
    return sizes, removed, digests


def repeated_spans(documents: DataFrame, length: int = 100) -> DataFrame:
    """Byte spans of each text that repeat an earlier one: (key, doc_id, spans).

    A span is covered by strings of `length` bytes that also start earlier: in
    a document with a smaller id, or before in the same one. Takes (doc_id,
    text); other columns are ignored. Documents are told apart by `key`, a
    hash of id and text, so repeated rows are one document; of documents that
    share an id the one with the smaller key is earlier, and null ids come
    first. Documents without such spans, as all null and short texts, are left
    out.
    """
    keyed = documents.select(document_key().alias("key"), "doc_id", F.col("text").cast("string").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    same = Window.partitionBy("print", "spread")
    listed = keyed.select("key", "text").mapInArrow(_list_prints(length), "print long, spread int, key long")
    listed = listed.withColumns({"uses": F.count("key").over(same), "told": F.count("*").over(same)})
    common = (F.col("spread") > 0) | (F.col("told") > F.col("uses")) | (F.col("uses") >= COMMON)
    listed = listed.where(F.col("key").isNotNull() & (common | (F.col("uses") > 1)))
    lists = listed.groupBy("key").agg(F.collect_set(F.when(~common, F.col("print"))).alias("prints"), F.collect_set(F.when(common, F.col("print"))).alias("common"))
    size = keyed.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    cut = keyed.join(lists, "key").dropDuplicates(["key"]).mapInArrow(_cut_stretches(length), _STRETCH.format(kind))
    marked = cut.groupBy(F.pmod(F.xxhash64("part"), F.lit(1 + size // SHARD_BYTES))).applyInArrow(_mark_later(length), "key long, start int, size int")
    joined = F.expr(f"""aggregate(array_sort(collect_list(struct(start as a, start + size + {length - 1} as b))), cast(array() as array<struct<a:int,b:int>>),
        (s, x) -> if(size(s) > 0 and x.a <= element_at(s, -1).b, concat(slice(s, 1, size(s) - 1), array(struct(element_at(s, -1).a as a, greatest(element_at(s, -1).b, x.b) as b))), concat(s, array(x))))""")
    return marked.groupBy("key").agg(joined.alias("spans"))


def document_key():
    return F.xxhash64("doc_id", F.col("text").cast("string"))


def corpus_without_repeats(spark: SparkSession, data_dir: str, length: int = 100) -> DataFrame:
    """What is left of every document without the spans that repeat earlier text."""
    documents = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    spans = tables.settled(repeated_spans(documents, length), "repeated-spans")
    joined = documents.withColumn("key", document_key()).join(tables.small(spans, spans.agg(F.coalesce(F.sum(F.size("spans")), F.lit(0))).first()[0]), "key", "left").select("doc_id", "text", "spans")

    def run(batches):
        for rows, _, _ in chunks(batches):
            cuts = rows.column("spans").to_pylist()
            sizes, removed, digests = _drop_spans(rows.column("text"), cuts)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, [len(c or []) for c in cuts])), pa.array(digests)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return joined.mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
