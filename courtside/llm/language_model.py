"""An interpolated modified Kneser-Ney word model of a corpus.

Spark counts runs of up to `order` words. They are stored as sorted arrays in
the shared folder, which scoring tasks memory-map, so a task holds only the
pages that its lookups touch. A word's number is its rank among the sorted
word hashes. A longer run is one 64-bit key made of the number of the run
without its last word and that word's number; its own number is its rank among
such keys, so the runs that continue another one lie side by side.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import tables
from courtside.llm.tokens import SPACED, chunks, text_of, word_hashes

#: The end of a text, counted as a word; a text's first word follows it.
END = np.uint64(0x9D5C0FB3A7E61A4D)
#: Keys that a task gathers before it hands them on.
GATHERED = 3_000_000
#: Text bytes for each stored segment.
SEGMENT_BYTES = 48 << 20
#: Number of a run of two or more end marks, which a text's first word follows.
START = (1 << 32) - 1
#: Runs between two stored sums.
STEP = 16


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an END after each text, and each text's first position."""
    words, firsts = word_hashes(data, offsets, SPACED)
    out = np.full(len(words) + len(firsts) - 1, END, np.uint64)
    out[np.arange(len(words)) + text_of(firsts)] = words
    return out, firsts + np.arange(len(firsts))


def _merge(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sum equal keys' counts over parts; the first array of a part holds the keys."""
    keys = np.concatenate([p[0] for p in parts])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    sums = [np.add.reduceat(np.concatenate([p[k] for p in parts]).astype(np.int64)[order], heads) if len(heads) else np.zeros(0, np.int64) for k in range(1, len(parts[0]))]
    return keys[heads], *sums


def _pack(arrays: tuple[np.ndarray, ...]) -> bytes:
    """Sorted keys and what goes with them, compressed.

    Of numbers only the steps are kept. Of 64-bit keys the upper halves rise
    slowly and the lower ones don't, so steps of the former and the latter as
    they are take least. Bytes of one place lie together.
    """
    keys, *rest = arrays
    halves = keys.dtype == np.uint64
    keys = keys.astype(np.uint64)
    columns = [np.diff(keys >> np.uint64(32), prepend=np.uint64(0)), keys & np.uint64(0xFFFFFFFF)] if halves else [np.diff(keys, prepend=np.uint64(0))]
    out = []
    for x in (*columns, *rest):
        width = max(1, (int(x.max(initial=0)).bit_length() + 7) // 8)
        out += [bytes([width]), x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()]
    data = b"".join(out)
    return bytes([halves]) + len(keys).to_bytes(8, "little") + len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(blob: bytes) -> tuple[np.ndarray, ...]:
    halves, n = blob[0], int.from_bytes(blob[1:9], "little")
    data = pa.decompress(blob[17:], decompressed_size=int.from_bytes(blob[9:17], "little"), codec="zstd", asbytes=True)
    at, out = 0, []
    while at < len(data):
        width = data[at]
        size = next(x for x in (1, 2, 4, 8) if x >= width)
        column = np.zeros((n, size), np.uint8)
        column[:, :width] = np.frombuffer(data, np.uint8, n * width, at + 1).reshape(width, n).T
        out.append(column.reshape(-1).view(f"<u{size}"))
        at += 1 + n * width
    keys = np.cumsum(out[0], dtype=np.uint64)
    return ((keys << np.uint64(32)) | out[1], *out[2:]) if halves else (keys, *out[1:])


_PART = "segment int, kind int, payload binary"


def _parts(kind: int, arrays: tuple[np.ndarray, ...], bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sorted arrays cut at `bounds`, a row for each segment that gets some."""
    cuts = np.concatenate([[0], np.searchsorted(arrays[0], bounds), [len(arrays[0])]])
    full = np.flatnonzero(np.diff(cuts))
    for some in np.array_split(full, max(1, len(full) // 16)):
        if len(some):
            blobs = [_pack(tuple(x[cuts[k] : cuts[k + 1]] for x in arrays)) for k in some]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(np.full(len(some), kind, np.int32)), pa.array(blobs, pa.binary())], ["segment", "kind", "payload"])


def _counted(kind: int, bounds: np.ndarray, keys_of: Callable) -> Callable:
    """A task step: count keys over a partition, handing on what it has gathered at times."""
    def run(batches):
        kept, waiting = [], 0
        for _, data, offsets in chunks(batches):
            keys, counts = np.unique(keys_of(data, offsets), return_counts=True)
            kept.append((keys, counts))
            waiting += len(keys)
            if waiting > GATHERED:
                kept = [_merge(kept)]
                waiting = len(kept[0][0])
                if waiting > GATHERED // 2:
                    yield from _parts(kind, kept[0], bounds)
                    kept, waiting = [], 0
        if kept:
            yield from _parts(kind, _merge(kept), bounds)

    return run


def _even(n: int) -> np.ndarray:
    """Bounds that cut the 64-bit hashes into n equal ranges."""
    return np.array([(k << 64) // n for k in range(1, n)], np.uint64)


def _save(folder: str, name: str, array: np.ndarray) -> None:
    # A retried or doubled task writes the same bytes; the rename makes them appear whole.
    part = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
    with open(part, "wb") as f:
        np.save(f, array)
    os.replace(part, os.path.join(folder, f"{name}.npy"))


class _Segments:
    """One sorted array kept in several files, with arrays that go with it."""

    def __init__(self, folder: str, names: tuple[str, ...], segments: list[tuple[int, int]]):
        self.starts = np.cumsum([0] + [n for _, n in segments])
        self.arrays = [[np.load(os.path.join(folder, f"{name}-{k}.npy"), mmap_mode="r") for name in names] for k, _ in segments]
        self.lows = np.array([x[0][0] for x in self.arrays], np.uint64)

    def find(self, keys: np.ndarray, *columns: int) -> tuple[np.ndarray, ...]:
        """Rank of each of the sorted keys, or -1, and its values in the columns, or 0."""
        rank = np.full(len(keys), -1, np.int64)
        out = [np.zeros(len(keys), np.float64) for _ in columns]
        cuts = np.append(np.searchsorted(keys, self.lows), len(keys))
        for k, arrays in enumerate(self.arrays):
            part = keys[cuts[k] : cuts[k + 1]]
            if len(part):
                at = np.minimum(np.searchsorted(arrays[0], part), len(arrays[0]) - 1)
                hit = np.flatnonzero(arrays[0][at] == part)
                rank[cuts[k] + hit] = at[hit] + self.starts[k]
                for values, c in zip(out, columns, strict=True):
                    values[cuts[k] + hit] = arrays[c][at[hit]]
        return rank, *out


class _Runs(_Segments):
    """Runs of one length by key, with their values once those are stored."""

    def __init__(self, folder: str, length: int, segments: list[tuple[int, int]], valued: bool = False):
        super().__init__(folder, (f"run{length}",), segments)
        if valued:
            self.few, self.many_at, self.many, self.sums = ([np.load(os.path.join(folder, f"{name}{length}-{k}.npy"), mmap_mode="r") for k, _ in segments] for name in ("few", "manyat", "many", "sums"))
            self.before = np.cumsum([np.zeros(3, np.int64), *(x[-1] for x in self.sums)], 0)

    def _each(self, ranks: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each segment that holds some of the ranks: which of them, and their places in it."""
        segment = np.searchsorted(self.starts, ranks, "right") - 1
        for k in np.flatnonzero(np.bincount(segment)):
            at = np.flatnonzero(segment == k)
            yield k, at, ranks[at] - self.starts[k]

    def keys(self, ranks: np.ndarray) -> np.ndarray:
        out = np.zeros(len(ranks), np.uint64)
        for k, at, place in self._each(ranks):
            out[at] = self.arrays[k][0][place]
        return out

    def values(self, ranks: np.ndarray) -> np.ndarray:
        """Value of each rank; that of -1 is 0."""
        out = np.zeros(len(ranks), np.int64)
        known = np.flatnonzero(ranks >= 0)
        for k, at, place in self._each(ranks[known]):
            found = self.few[k][place].astype(np.int64)
            large = np.flatnonzero(found == 255)
            found[large] = self.many[k][np.searchsorted(self.many_at[k], place[large])]
            out[known[at]] = found
        return out

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """How many runs come before each of the sorted keys."""
        cuts = np.append(np.searchsorted(keys, self.lows), len(keys))
        out = np.zeros(len(keys), np.int64)
        for k, arrays in enumerate(self.arrays):
            part = slice(cuts[k], cuts[k + 1])
            out[part] = np.searchsorted(arrays[0], keys[part]) + self.starts[k]
        return out

    def _within(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Sum of the values from each start to its end, and how many of them are 1 and 2, read one by one."""
        upto = np.append(0, np.cumsum(ends - starts))
        values = self.values(np.arange(upto[-1]) + np.repeat(starts - upto[:-1], ends - starts))
        sums = np.stack([np.append(0, np.cumsum(x, dtype=np.int64)) for x in (values, values == 1, values == 2)], 1)
        return sums[upto[1:]] - sums[upto[:-1]]

    def _upto(self, places: np.ndarray) -> np.ndarray:
        """The same from the first run to each place, by the stored sums and what lies behind the last of them."""
        segment = np.clip(np.searchsorted(self.starts, places, "right") - 1, 0, len(self.arrays) - 1)
        inside = places - self.starts[segment]
        out = np.zeros((len(places), 3), np.int64)
        for k in np.flatnonzero(np.bincount(segment)):
            at = np.flatnonzero(segment == k)
            out[at] = self.before[k] + self.sums[k][inside[at] // STEP]
        return out + self._within(places - inside % STEP, places)

    def continued(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted numbers of shorter runs: the sum of values of the runs that continue each, and how many have 1, 2 and more."""
        low = numbers.astype(np.uint64) << np.uint64(32)
        starts, ends = self._places(low), self._places(low | np.uint64(0xFFFFFFFF))
        # Most runs are continued in few ways, which are quicker to add up than to look up.
        few = ends - starts <= STEP
        found = np.zeros((len(numbers), 3), np.int64)
        found[few] = self._within(starts[few], ends[few])
        found[~few] = self._upto(ends[~few]) - self._upto(starts[~few])
        return found[:, 0], np.stack([found[:, 1], found[:, 2], ends - starts - found[:, 1] - found[:, 2]], 1)


def _save_values(folder: str, length: int, segment: int, values: np.ndarray) -> list[int]:
    """Store the values of a segment's runs; returns how many are 1, 2, 3, 4, and 3 or more."""
    _save(folder, f"few{length}-{segment}", np.minimum(values, 255).astype(np.uint8))
    many = np.flatnonzero(values >= 255)
    _save(folder, f"manyat{length}-{segment}", many)
    _save(folder, f"many{length}-{segment}", values[many])
    heads = np.arange(0, len(values), STEP)
    steps = np.stack([np.add.reduceat(x, heads, dtype=np.int64) for x in (values, values == 1, values == 2)], 1)
    sums = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(steps, 0)])
    _save(folder, f"sums{length}-{segment}", sums.astype(np.min_scalar_type(int(sums.max()))))
    return [*_seen(values), int((values >= 3).sum())]


@dataclass
class WordModel:
    """Where a model's arrays lie, and its totals; segments and discounts are by length of the runs, from one word on."""

    folder: str
    segments: list[list[tuple[int, int]]]
    tokens: int
    distinct: int
    discounts: list[tuple[float, float, float]]
    word_classes: tuple[int, int, int]


def _discounts(seen: list[int]) -> tuple[float, float, float]:
    """Discounts for counts 1, 2 and more, from how many keys have the counts 1 to 4."""
    n1, n2, n3, n4 = seen
    if not (n1 and n2 and n3):
        return 0.5, 0.5, 0.5  # too little text to estimate them
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(d, 0.05), c - 0.05) for c, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3)))


def _seen(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def _word_ids(model_words: _Segments, sequence: np.ndarray) -> np.ndarray:
    distinct, back = np.unique(sequence, return_inverse=True)
    return model_words.find(distinct)[0][back]


def _before(numbers: np.ndarray, firsts: np.ndarray, start: int) -> np.ndarray:
    """The number one position earlier; a text's first word has `start` before it."""
    before = np.empty_like(numbers)
    before[1:] = numbers[:-1]
    before[firsts[:-1]] = start
    return before


def _keys(before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return (before.astype(np.uint64) << np.uint64(32)) | ids.astype(np.uint64)


def _ranks(runs: _Segments, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Numbers of the runs made of `before` and a word, or -1."""
    out = np.full(len(ids), -1, np.int64)
    known = np.flatnonzero((before >= 0) & (ids >= 0))
    out[known] = _word_ids(runs, _keys(before[known], ids[known]))
    return out


def _without_first(runs: list[_Runs], end: int, length: int, numbers: np.ndarray) -> np.ndarray:
    """Numbers of runs of `length` words without their first word; runs[k] has those of k + 2 words."""
    out = np.full(len(numbers), end if length == 2 else START, np.int64)
    inner = np.flatnonzero(numbers != START)
    keys = runs[length - 2].keys(numbers[inner])
    last = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    if length > 2:
        last = _ranks(runs[length - 3], _without_first(runs, end, length - 1, (keys >> np.uint64(32)).astype(np.int64)), last)
    out[inner] = last
    return out


def train(documents: DataFrame, order: int = 3) -> WordModel:
    """Count the texts of `documents` and store the model in the shared folder.

    A word's chance depends on the order - 1 words before it. Null texts count
    as empty, which are one end mark each. Without documents every word is
    unknown. Holds fewer than 2**32 distinct runs of each length below `order`.
    """
    if order < 2:
        raise ValueError("the order must be 2 or more")
    spark = documents.sparkSession
    texts = documents.select(F.col("text").cast("string").alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = 1 + size // SEGMENT_BYTES
    folder = tables.shared_folder(spark, "word-model")

    def save_words(table: pa.Table) -> pa.Table:
        keys, counts = _merge([_unpack(x.as_py()) for x in table["payload"]])
        k = table["segment"][0].as_py()
        _save(folder, f"run1-{k}", keys)
        _save(folder, f"count-{k}", counts)
        return pa.table({"segment": [k], "size": [len(keys)], "total": [int(counts.sum())]})

    parts = texts.mapInArrow(_counted(0, _even(n), lambda data, offsets: _sequences(data, offsets)[0]), _PART)
    saved = sorted(parts.groupBy("segment").applyInArrow(save_words, "segment long, size long, total long").collect())
    words = [(r.segment, r["size"]) for r in saved]
    distinct, tokens = sum(r["size"] for r in saved), sum(r.total for r in saved)
    if not distinct:
        return WordModel(folder, [], 0, 0, [], (0, 0, 0))

    def cuts(length: int, shorter: list[tuple[int, int]], often: list[tuple[int, int]]) -> np.ndarray:
        """Keys that cut the runs of a length evenly, those that continue one frequent run by their last word."""
        counts = np.concatenate([np.load(os.path.join(folder, f"count-{k}.npy"), mmap_mode="r") for k, _ in words])
        upto = np.cumsum(counts)
        if length == 2:
            goals = np.arange(1, n) * (tokens / n)
            first = np.minimum(np.searchsorted(upto, goals, "right"), distinct - 1)
            share = 1 - (upto[first] - goals) / counts[first]
            return _keys(first, np.minimum(np.searchsorted(upto, share * tokens), distinct - 1))
        texts_seen = int(_Segments(folder, ("run1", "count"), words).find(np.array([END]), 1)[1][0])
        found = [_keys(np.cumsum([size for _, size in shorter])[:-1], np.zeros(len(shorter) - 1, np.int64))]
        for number, count in [*often, (START, texts_seen)]:
            parts = 1 + count * n // tokens
            last = np.searchsorted(upto, np.arange(parts) * (tokens / parts))
            found.append(_keys(np.full(parts, number), last)[int(parts == 1) :])
        return np.unique(np.concatenate(found))

    def count_runs(length: int, segments: list, often: list) -> Callable:
        def run(batches):
            known = [_Segments(folder, (f"run{k}",), x) for k, x in enumerate(segments, 1)]
            end = int(known[0].find(np.array([END]))[0][0])

            def keys_of(data, offsets):
                sequence, firsts = _sequences(data, offsets)
                ids = _word_ids(known[0], sequence)
                before = _before(ids, firsts, end)
                for shorter in known[1:]:
                    before = _before(_ranks(shorter, before, ids), firsts, START)
                return _keys(before, ids)

            yield from _counted(0, cuts(length, segments[-1], often), keys_of)(batches)

        return run

    def save_runs(length: int) -> Callable:
        def run(table: pa.Table) -> pa.Table:
            keys, counts = _merge([_unpack(x.as_py()) for x in table["payload"]])
            k = table["segment"][0].as_py()
            _save(folder, f"run{length}-{k}", keys)
            seen = _save_values(folder, length, k, counts) if length == order else []
            often = np.flatnonzero(counts > tokens // (2 * n)) if length < order else []
            return pa.table({"segment": [k], "size": [len(keys)], "seen": pa.array([seen], pa.list_(pa.int64())),
                             "places": pa.array([list(map(int, often))], pa.list_(pa.int64())), "counts": pa.array([[int(counts[x]) for x in often]], pa.list_(pa.int64()))})

        return run

    def beginnings(length: int, segments: list) -> Callable:
        """How many different words come before each run that is one word shorter than `length`."""
        bounds = np.cumsum([size for _, size in segments[length - 2]])[:-1]

        def run(batches):
            runs = [_Runs(folder, k, segments[k - 1]) for k in range(2, length)]
            end = int(_Segments(folder, ("run1",), words).find(np.array([END]))[0][0])
            for batch in batches:
                for k in batch.column(0).to_pylist():
                    keys = np.load(os.path.join(folder, f"run{length}-{k}.npy"), mmap_mode="r")
                    kept = []
                    for at in range(0, len(keys), GATHERED):
                        part = np.asarray(keys[at : at + GATHERED])
                        numbers = (part & np.uint64(0xFFFFFFFF)).astype(np.int64)
                        if length > 2:
                            first, back = np.unique(part >> np.uint64(32), return_inverse=True)
                            numbers = _ranks(runs[-1], _without_first(runs, end, length - 1, first.astype(np.int64))[back], numbers)
                        kept.append(np.unique(numbers, return_counts=True))
                    yield from _parts(1, _merge(kept), bounds)

        return run

    def save_beginnings(length: int, segments: list[tuple[int, int]]) -> Callable:
        starts = np.cumsum([0] + [size for _, size in segments])

        def run(table: pa.Table) -> pa.Table:
            at = table["segment"][0].as_py()
            values = np.zeros(segments[at][1], np.int64)
            for blob in table["payload"]:
                numbers, counts = _unpack(blob.as_py())
                values[numbers.astype(np.int64) - starts[at]] += counts
            return pa.table({"seen": [_save_values(folder, length, segments[at][0], values)]})

        return run

    segments, often, seen = [words], [], []
    for length in range(2, order + 1):
        if sum(size for _, size in segments[-1]) >= START:
            raise ValueError(f"the corpus has too many distinct runs of {length - 1} words")
        counted = texts.mapInArrow(count_runs(length, list(segments), often), _PART).groupBy("segment")
        saved = sorted(counted.applyInArrow(save_runs(length), "segment long, size long, seen array<long>, places array<long>, counts array<long>").collect())
        segments.append([(r.segment, r["size"]) for r in saved])
        starts = np.cumsum([0] + [r["size"] for r in saved])
        often = [(int(start) + place, count) for start, r in zip(starts, saved, strict=False) for place, count in zip(r.places, r.counts, strict=True)]
        stored = spark.createDataFrame([(r.segment,) for r in saved], "segment long").repartition(len(saved), "segment")
        begun = stored.mapInArrow(beginnings(length, list(segments)), _PART).groupBy("segment").applyInArrow(save_beginnings(length - 1, segments[-2]), "seen array<long>")
        seen.append([sum(x) for x in zip(*(r.seen for r in begun.collect()), strict=True)])
    seen.append([sum(x) for x in zip(*(r.seen for r in saved), strict=True)])
    return WordModel(folder, segments, tokens, distinct, [_discounts(x[:4]) for x in seen], (seen[0][0], seen[0][1], seen[0][4]))


def _discount(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *discounts])[np.minimum(counts, 3).astype(int)], 0)


def _scorer(model: WordModel) -> Callable:
    """For a chunk of texts: tokens, known tokens, add-one score and model score of each."""
    empty = model.distinct == 0
    if not empty:
        words = _Segments(model.folder, ("run1", "count"), model.segments[0])
        runs = [_Runs(model.folder, k, x, valued=True) for k, x in enumerate(model.segments, 1)]
        end = int(words.find(np.array([END]))[0][0])
        pairs = sum(size for _, size in model.segments[1])
        unseen = float(np.dot(model.discounts[0], model.word_classes)) / pairs / (model.distinct + 1)

    def score(data: np.ndarray, offsets: np.ndarray):
        sequence, firsts = _sequences(data, offsets)
        distinct, back = np.unique(sequence, return_inverse=True)
        if empty:
            zero = np.zeros(len(offsets) - 1)
            return np.diff(firsts), zero.astype(np.int64), zero, zero
        ids, counts = words.find(distinct, 1)
        base = np.log10((counts + 1) / (model.tokens + model.distinct + 1))
        # A word by itself is as likely as the share of all pairs that it ends; some is kept for unknown words.
        chance = (_discount(runs[0].values(ids), model.discounts[0]) / pairs + unseen)[back]
        ids = ids[back]
        before = _before(ids, firsts, end)
        for longer, discounts in zip(runs[1:], model.discounts[1:], strict=True):
            numbers = _ranks(longer, before, ids)
            asked, where = np.unique(before, return_inverse=True)
            total, classes = np.zeros(len(asked)), np.zeros((len(asked), 3))
            total[asked >= 0], classes[asked >= 0] = longer.continued(asked[asked >= 0])
            total, rest = total[where], (classes @ np.array(discounts))[where]
            chance = np.where(total > 0, (_discount(longer.values(numbers), discounts) + rest * chance) / np.maximum(total, 1), chance)
            before = _before(numbers, firsts, START)
        sums = lambda x: np.add.reduceat(x, firsts[:-1])
        return np.diff(firsts), sums((ids >= 0).astype(np.int64)), sums(base[back]), sums(np.log10(chance))

    return score


def score(documents: DataFrame, model: WordModel) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to each row.

    Scores are log10 probabilities of the whole text with its end; null is an
    empty text. base_score is that of single words with one added to every
    count. Perplexity is 10 ** (-score / n_tokens). Columns of those names
    are replaced; of other columns, `text` is dropped.
    """
    added = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in documents.columns if c.lower() not in {*added, "train_tokens", "text"}]

    def run(batches):
        of = _scorer(model)
        for rows, data, offsets in chunks(batches):
            yield pa.RecordBatch.from_arrays([rows.column("kept"), *(pa.array(x) for x in of(data, offsets))], ["kept", *added])

    packed = documents.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("kept"), F.col("text").cast("string").alias("text"))
    kind = packed.schema["kept"].dataType.simpleString()
    return (packed.mapInArrow(run, f"kept {kind}, n_tokens long, n_known long, base_score double, score double")
            .select("kept.*", *added[:2], F.lit(model.tokens).cast("long").alias("train_tokens"), *added[2:]))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of six sevenths of them."""
    documents = tables.read(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False)).alias("held_out"))
    return score(documents, train(documents.where(~F.col("held_out"))))
