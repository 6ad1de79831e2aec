"""Group documents whose sets of word shingles overlap, by a prefix-tree join.

Each document is its set of shingles in one global order, commonest first.
Two similar sets must share one of their rarest shingles, so only those are
joined. Documents that meet there are compared in a prefix tree: sets that
begin alike are neighbours, share the overlap counted so far, and are left as
soon as what remains is too short to reach the wanted similarity.

Exact copies are one class throughout. A shingle's documents are first
compared with the most typical one only; after that, only those that are not
yet in one group are compared with each other, so a large group of copies
costs in proportion to its size and no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.llm import tables
from courtside.llm.components import components
from courtside.llm.tokens import SPACED, chunks, inside_texts, mix, ngram_hashes, text_of, word_hashes

#: Frequent shingles that get a place of their own in the global order; the rest follow by hash.
RANKED = 200_000
#: Distinct shingles that a task holds while it looks for frequent ones.
HELD = 1_000_000
#: Documents of one shingle that share a task at first.
SALTED = 50_000
#: Shingles of the texts that are compared in one task step.
COMPARED = 500_000
#: Numbers in a set's outline, which bounds what two sets can share.
OUTLINE = 128


def _shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, and the text they belong to, in order of text and hash."""
    hashes, firsts = word_hashes(data, offsets, SPACED)
    owner, counts = text_of(firsts), np.diff(firsts)
    at = np.flatnonzero(inside_texts(firsts, words))
    found, text = [ngram_hashes(hashes, words)[at]], [owner[at]]
    for n in range(1, words):
        short = np.flatnonzero(counts == n)
        if len(short):
            found.append(ngram_hashes(hashes, n)[firsts[short]] + np.uint64(n))
            text.append(short)
    found, text = np.concatenate(found), np.concatenate(text)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], text[new]


def _classes(found: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set, and a hash that equal sets share."""
    heads = np.searchsorted(text, np.arange(n + 1))
    sums = np.append(np.uint64(0), np.cumsum(mix(found ^ np.uint64(0x5BF03635D1A2C3E7))))
    size = np.diff(heads)
    return size, mix(sums[heads[1:]] - sums[heads[:-1]] + size.astype(np.uint64)).view(np.int64)


def _outlines(found: np.ndarray, text: np.ndarray, n: int) -> pa.Array:
    """How many shingles of each set fall to each of a few remainders.

    Two sets share at most the sum of the smaller numbers, so most pairs that
    only meet by chance are told apart without their texts.
    """
    counts = np.bincount(text * OUTLINE + (found % np.uint64(OUTLINE)).astype(np.int64), minlength=n * OUTLINE)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, (n + 1) * OUTLINE, OUTLINE, dtype=np.int32)), pa.array(counts.astype(np.int32)))


def _first_of_each(size: np.ndarray, cls: np.ndarray) -> np.ndarray:
    full = np.flatnonzero(size)
    return full[np.unique(cls[full], return_index=True)[1]]


def _profiles(words: int) -> Callable:
    """A row for each text, and rows without a key for shingles that many of them have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "size", "cls", "outline"]
        held, many, key = [], 0, None

        def frequent() -> tuple[np.ndarray, np.ndarray]:
            keys = np.concatenate([k for k, _ in held])
            order = np.argsort(keys)
            keys = keys[order]
            heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
            counts = np.add.reduceat(np.concatenate([c for _, c in held])[order], heads) if len(keys) else heads
            return keys[heads][counts > 1], counts[counts > 1]

        def counted(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
            for a in range(0, len(keys), 100_000):
                k, c = keys[a : a + 100_000], counts[a : a + 100_000]
                yield pa.RecordBatch.from_arrays([pa.nulls(len(k), key), pa.array(c), pa.array(k.view(np.int64)), pa.nulls(len(k), pa.list_(pa.int32()))], names)

        for rows, data, offsets in chunks(batches):
            found, text = _shingles(data, offsets, words)
            size, cls = _classes(found, text, rows.num_rows)
            key = rows.column("key").type
            yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(size.astype(np.int64)), pa.array(cls), _outlines(found, text, rows.num_rows)], names)
            keep = np.zeros(rows.num_rows, bool)
            keep[_first_of_each(size, cls)] = True
            held.append(np.unique(found[keep[text]], return_counts=True))
            many += len(held[-1][0])
            if many > HELD:
                held = [frequent()]
                many = len(held[0][0])
                if many > HELD // 2:
                    yield from counted(*held[0])
                    held, many = [], 0
        if held:
            yield from counted(*frequent())

    return run


class _Order:
    """The global order of shingles: places of frequent ones, commonest first, then hashes."""

    def __init__(self, shingles: list[int], counts: list[int]):
        shingles = np.array(shingles, np.int64).view(np.uint64)
        self.place = np.argsort(np.argsort(-np.array(counts, np.int64), kind="stable"), kind="stable") if len(counts) else np.zeros(0, np.int64)
        order = np.argsort(shingles)
        self.shingles, self.place, self.counts = shingles[order], self.place[order], np.array(counts, np.int64)[order]

    def __call__(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and known count of each shingle; those without a place come last."""
        if not len(self.shingles):
            return np.full(len(found), RANKED), np.zeros(len(found), np.int64)
        at = np.minimum(np.searchsorted(self.shingles, found), len(self.shingles) - 1)
        hit = self.shingles[at] == found
        return np.where(hit, self.place[at], RANKED), np.where(hit, self.counts[at], 0)


def _postings(words: int, percent: int, order: _Order) -> Callable:
    """For each class of equal sets, its rarest shingles with how many rarer ones it has."""
    def run(batches):
        for rows, data, offsets in chunks(batches):
            found, text = _shingles(data, offsets, words)
            size, cls = _classes(found, text, rows.num_rows)
            keep = np.zeros(rows.num_rows, bool)
            keep[_first_of_each(size, cls)] = True
            found, text = found[keep[text]], text[keep[text]]
            place, count = order(found)
            by = np.lexsort((found, place, text))
            found, text, count = found[by], text[by], count[by]
            rarer = np.searchsorted(text, text, "right") - 1 - np.arange(len(text))
            need = (percent * size[text] + 99) // 100
            at = np.flatnonzero(rarer <= size[text] - need)
            salt = mix(cls[text[at]].view(np.uint64)) % (1 + count[at] // SALTED).astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[at].view(np.int64)), pa.array(np.where(count[at] > SALTED, salt + np.uint64(1), 0).astype(np.int32)), pa.array(cls[text[at]]), pa.array(size[text[at]].astype(np.int32)), pa.array(rarer[at].astype(np.int32))],
                ["shingle", "salt", "cls", "size", "rarer"])

    return run


def _walk_tree(sets: list[np.ndarray], probe: np.ndarray, percent: int) -> list[int]:
    """Which of the ordered sets reach the wanted share of the union with the probe.

    Sets sorted as sequences are a prefix tree read depth first: what a set
    has in common with the one before it is their path, whose overlap with the
    probe is already counted. A branch whose remaining length can't reach the
    goal is left there, and so are all sets that continue it.
    """
    probe = np.sort(probe)
    order = sorted(range(len(sets)), key=lambda k: sets[k].byteswap().tobytes())
    out, path, upto, left = [], np.zeros(0, np.uint64), np.zeros(1, np.int64), None
    for k in order:
        now = sets[k]
        goal = -(-percent * (len(now) + len(probe)) // (100 + percent))
        n = min(len(now), len(path))
        differ = np.flatnonzero(now[:n] != path[:n])
        depth = int(differ[0]) if len(differ) else n
        depth = min(depth, len(upto) - 1)
        if min(upto[depth] + len(now) - depth, len(now), len(probe)) < goal:
            path, upto = now[:depth], upto[: depth + 1]
            continue
        rest = now[depth:]
        hit = probe[np.minimum(np.searchsorted(probe, rest), len(probe) - 1)] == rest
        path, upto = now, np.append(upto[: depth + 1], upto[depth] + np.cumsum(hit))
        if upto[-1] >= goal:
            out.append(k)
    return out


def _compare(words: int, percent: int, order: _Order) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        hub, cls = table["hub"].to_numpy(), table["cls"].to_numpy()
        by = np.lexsort((cls != hub, table["block"].to_numpy(), hub))
        texts, hub, cls, block = table.select(["text"]).take(pa.array(by)), hub[by], cls[by], table["block"].to_numpy()[by]
        del table
        a, b = [], []
        sets: list[np.ndarray] = []
        for _, data, offsets in chunks(texts.to_batches()):
            found, text = _shingles(data, offsets, words)
            place = order(found)[0]
            # The place leads the code, so codes sort in the global order.
            code = (place.astype(np.uint64) << np.uint64(46)) | (found >> np.uint64(18))
            by = np.lexsort((code, text))
            sets += np.split(code[by], np.searchsorted(text[by], np.arange(1, len(offsets) - 1)))
        heads = np.flatnonzero(np.append(True, (hub[1:] != hub[:-1]) | (block[1:] != block[:-1])))
        for s, e in zip(heads, np.append(heads[1:], len(hub)), strict=True):
            for k in _walk_tree(sets[s + 1 : e], sets[s], percent):
                a.append(hub[s])
                b.append(cls[s + 1 + k])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Put documents that are linked by similar texts into groups.

    Two documents are linked if their sets of `words`-word shingles share at
    least `percent` hundredths of their union. A text of fewer words is one
    shingle; null, empty and blank texts have none and are linked with
    nothing. Takes (doc_id, text), other columns are ignored, and returns for
    each row, repeated ones included: doc_id, n_shingles, component_id (the
    smallest id of its group), text_key (a hash of the text), and first, which
    marks one id and text of each group.
    """
    key = F.struct("doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_key"))
    keyed = documents.select(key.alias("key"), F.col("text").cast("string").alias("text"))
    found = tables.settled(keyed.mapInArrow(_profiles(words), f"key {keyed.schema['key'].dataType.simpleString()}, size long, cls long, outline array<int>"), "shingle-profiles")
    ranked = found.where("key is null").groupBy("cls").agg(F.sum("size").alias("n")).orderBy(F.desc("n"), "cls").limit(RANKED).collect()
    order = _Order([r.cls for r in ranked], [r.n for r in ranked])

    same = Window.partitionBy("shingle", "salt")
    goal = lambda a, b: F.ceil(percent * (F.col(a) + F.col(b)) / F.lit(100 + percent) - 1e-9)
    reach = lambda x, y: (F.col(f"size{x}") - F.col(f"rarer{x}") >= goal(f"size{x}", f"size{y}")) & (F.col(f"size{y}") - F.col(f"rarer{y}") >= goal(f"size{x}", f"size{y}"))
    met = keyed.select("text").mapInArrow(_postings(words, percent, order), "shingle long, salt int, cls long, size int, rarer int")
    # Copies from different tasks are merged here, where the rows of a shingle already share a partition.
    met = (met.withColumns({"hub": F.min(F.struct("rarer", "cls", "size")).over(same), "low": F.min("cls").over(same), "high": F.max("cls").over(same), "salted": F.col("salt") > 0, "several": (F.count("*").over(same) > 2) | (F.col("salt") > 0)})
           .where("low <> high or salt > 0").select("shingle", "salt", "cls", "size", "rarer", "salted", "several", F.col("hub.cls").alias("hub"), F.col("hub.size").alias("size_h"), F.col("hub.rarer").alias("rarer_h")).distinct().drop("salt"))
    met = tables.settled(met, "shared-shingles")

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs (hub, cls) that are similar, found in prefix trees."""
        needed = pairs.select(F.explode(F.array("hub", "cls")).alias("cls")).distinct()
        sets = found.where("key is not null and size > 0").join(tables.small(needed, 2 * pairs.count()), "cls", "left_semi")
        sets = tables.settled(sets.groupBy("cls").agg(F.min("key").alias("key"), F.first("size").alias("size"), F.first("outline").alias("outline")), "compared-sets")
        side = lambda c: sets.select(F.col("cls").alias(c), F.col("size").alias(f"size_{c}"), F.col("outline").alias(f"outline_{c}"))
        shared = F.expr("aggregate(zip_with(outline_hub, outline_cls, (x, y) -> least(x, y)), 0L, (n, x) -> n + x)")
        pairs = pairs.join(side("hub"), "hub").join(side("cls"), "cls").where(shared >= goal("size_hub", "size_cls")).select("hub", "cls", "size_hub", "size_cls")
        pairs = tables.settled(pairs, "close-pairs")

        # Tasks are dealt shares of about the same number of shingles, however long or short the texts.
        count, shingles = pairs.agg(F.count("*"), F.coalesce(F.sum(F.col("size_hub") + F.col("size_cls")), F.lit(0))).first()
        blocks = 1 + shingles // COMPARED
        # One document stands for each class; rows that repeat it are merged.
        needed = pairs.select(F.explode(F.array("hub", "cls")).alias("cls")).distinct()
        chosen = sets.join(needed, "cls", "left_semi").select("cls", F.col("key.doc_id").alias("id"), F.col("key.text_key").alias("text_key"))
        own = keyed.join(tables.small(chosen, 2 * count), F.col("key.doc_id").eqNullSafe(F.col("id")) & (F.col("key.text_key") == F.col("text_key")))
        own = own.groupBy("cls").agg(F.min("text").alias("text"))
        sizes = pairs.groupBy("hub").agg(F.sum("size_cls").alias("n"))
        dealt = pairs.join(sizes, "hub").select("hub", "cls", F.pmod(F.xxhash64("cls"), 1 + F.floor(F.col("n") / COMPARED)).alias("block"))
        rows = dealt.union(dealt.select("hub", F.col("hub").alias("cls"), "block").distinct()).join(own, "cls")
        return (rows.withColumn("bucket", F.pmod(F.xxhash64("hub", "block"), F.lit(blocks))).groupBy("bucket")
                .applyInArrow(_compare(words, percent, order), "a long, b long"))

    tried = tables.settled(met.where("hub <> cls").withColumnsRenamed({"size": "size_c", "rarer": "rarer_c"}).where(reach("_h", "_c")).select("hub", "cls").distinct(), "tried-pairs")
    first_links = tables.settled(links(tried), "similar-pairs")
    roots = components(first_links)

    # What is still apart, at shingles that more than a pair of classes share, or a pair that was dealt to different tasks.
    placed = met.where("several").select("shingle", "cls", "size", "rarer", "salted").join(roots.withColumnRenamed("node", "cls"), "cls", "left").withColumn("root", F.coalesce("root", "cls"))
    placed = tables.settled(placed, "placed-shingles")
    apart = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"), F.max("salted").alias("salted")).where("low <> high and (n > 2 or salted)").select("shingle")
    apart = tables.settled(apart, "apart-shingles")
    placed = placed.join(tables.small(apart, apart.count()), "shingle", "left_semi")
    side = lambda x: placed.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in ("cls", "size", "rarer", "root")))
    rest = side("a").join(side("b"), "shingle").where((F.col("cls_a") < F.col("cls_b")) & (F.col("root_a") != F.col("root_b")) & reach("_a", "_b"))
    rest = rest.select(F.col("cls_a").alias("hub"), F.col("cls_b").alias("cls")).distinct()
    known = tried.union(tried.select(F.col("cls").alias("hub"), F.col("hub").alias("cls")))
    rest = tables.settled(rest.join(known, ["hub", "cls"], "left_anti"), "rest-pairs")
    if not rest.isEmpty():
        more = tables.settled(links(rest), "similar-pairs")
        if not more.isEmpty():
            roots = components(first_links.union(more))

    rows = found.where("key is not null").select("key.*", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("cls")).alias("node")).join(roots, "node", "left")
    rows = rows.withColumn("root", F.coalesce("root", "node"))
    chosen = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key"))
    groups = rows.where("root is not null").groupBy("root").agg(chosen.alias("chosen"))
    joined = rows.join(groups, "root", "left")
    lone = F.col("root").isNull()
    return joined.select("doc_id", "n_shingles", F.when(lone, F.col("doc_id")).otherwise(F.col("chosen.doc_id")).alias("component_id"), "text_key",
                         (lone | (F.col("doc_id").eqNullSafe(F.col("chosen.doc_id")) & (F.col("text_key") == F.col("chosen.text_key")))).alias("first"))


def one_of_each(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents marked first in `groups`, once each, with all their columns."""
    first = groups.where("first").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    keyed = documents.withColumn("_text_key", F.xxhash64(F.col("text").cast("string")))
    kept = keyed.join(first, keyed["doc_id"].eqNullSafe(first["_id"]) & (keyed["_text_key"] == first["_key"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_documents(tables.read(spark, data_dir, "documents"), words=4, percent=85).select("doc_id", "n_shingles", "component_id")
