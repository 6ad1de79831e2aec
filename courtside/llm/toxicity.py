"""A classifier of toxic texts: a bidirectional gated recurrent network.

A text is read in overlapping windows of words. Each word enters as the sum
of learnt vectors for the word itself and for the character runs in it, so
unseen forms of a known root are told too. Two recurrent layers read a window
from either end, attention picks the places that matter, and the text gets
the score of its worst window. Labels are known for whole texts only, so
training goes in rounds: score all windows of all labelled texts, learn from
the worst of each, and start again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import tables
from courtside.llm.quality_classifier import held_out
from courtside.llm.tokens import LETTERS, LOWER, chunks, mix, pieces, prefix_hashes, span_hashes, text_of, word_spans

WINDOW, STEP = 32, 16
#: Labelled documents of either kind that the network is fitted on, at most.
FIT_DOCUMENTS = 2_000
#: Words and character runs with a vector of their own, and the bytes of a run.
VOCABULARY, RUNS = 4_096, (3, 4, 5, 6)
#: Fitting documents in which a word or run must occur to get one.
SEEN = 4
_SLOTS = 1 << 18


def word_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts as numbers of their different words, each text's first word, and the hashed parts of each different word."""
    data = LOWER[data]
    starts, ends, firsts = word_spans(data, offsets, LETTERS)
    sums = prefix_hashes(data)
    _, first, words = np.unique(span_hashes(sums, starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]
    # The whole word, its first runs (marked as such) and all runs inside it.
    owners, parts = [np.arange(len(first))], [span_hashes(sums, starts, ends) ^ np.uint64(1)]
    for size in RUNS:
        long = np.flatnonzero(ends - starts >= size)
        owners.append(long)
        parts.append(span_hashes(sums, starts[long], starts[long] + size) ^ np.uint64(2))
        inner = np.repeat(long, ends[long] - starts[long] - size)
        at = starts[inner] + 1 + np.arange(len(inner)) - np.searchsorted(inner, inner)
        owners.append(inner)
        parts.append(span_hashes(sums, at, at + size))
    return words, firsts, np.concatenate(owners), np.concatenate(parts)


class Vocabulary:
    """Numbers from 1 for the known parts; a direct table, so that most unknown ones cost one look."""

    def __init__(self, parts: np.ndarray):
        self.keys, self.numbers = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int32)
        at = (mix(parts) % np.uint64(_SLOTS)).astype(np.int64)
        self.keys[at], self.numbers[at] = parts, np.arange(1, len(parts) + 1)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As word_parts, with numbers for known parts and without unknown ones; word 0 has no parts."""
        words, firsts, owners, parts = word_parts(data, offsets)
        at = (mix(parts) % np.uint64(_SLOTS)).astype(np.int64)
        known = np.flatnonzero(self.keys[at] == parts)
        return words + 1, firsts, owners[known] + 1, self.numbers[at[known]]


def windows(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window and the text it belongs to; each text has one at least."""
    counts = np.diff(firsts)
    number = np.maximum(1, -(-(counts - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(counts)), number)
    place = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    return firsts[:-1][text] + place * STEP, text


def window_words(words: np.ndarray, firsts: np.ndarray, starts: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Words of the windows, one column each; places behind a text's end hold word 0."""
    at = starts + np.arange(WINDOW)[:, None]
    return np.where(at < firsts[1:][text], np.append(words, 0)[np.minimum(at, len(words))], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.exp(-np.clip(x, -60, 60))
    x += 1
    return np.reciprocal(x, out=x)


class GatedNetwork:
    """Two gated recurrent layers and attention over their states; small enough to ship with every task."""

    def __init__(self, parts: int, width: int = 8, hidden: int = 8, seed: int = 5):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[-2] if len(shape) > 1 else shape[0]), shape)
        self.p = {"parts": draw.normal(0, 0.1, (parts + 1, width)), "into": normal(2, width, 3 * hidden), "back": normal(2, hidden, 3 * hidden), "gates": np.zeros((2, 1, 3 * hidden)),
                  "look": normal(2 * hidden, hidden), "weigh": normal(hidden), "judge": normal(2 * hidden), "prior": np.zeros(1)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        self.hidden = hidden

    def vectors(self, owners: np.ndarray, numbers: np.ndarray, words: int) -> np.ndarray:
        """Input vector of each different word: the sum of its parts'."""
        rows = self.p["parts"][numbers]
        return np.stack([np.bincount(owners, rows[:, k], words) for k in range(rows.shape[1])], 1).astype(np.float32)

    def forward(self, vectors: np.ndarray, seen: np.ndarray, keep: bool = False) -> dict:
        """Score of each window (a column of word numbers); `keep` holds on to what the way back needs."""
        p, n, size = self.p, self.hidden, seen.shape[1]
        there = seen > 0
        states = np.zeros((2, WINDOW + 1, size, n), np.float32)
        steps = []
        for way in (0, 1):
            inputs = vectors @ p["into"][way] + p["gates"][way]
            h = states[way, 0]
            for t in range(WINDOW):
                at = seen[t if way == 0 else WINDOW - 1 - t]
                x, b = inputs[at], h @ p["back"][way]
                gate = _sigmoid(x[:, : 2 * n] + b[:, : 2 * n])
                new = np.tanh(x[:, 2 * n :] + gate[:, n:] * b[:, 2 * n :])
                if keep:
                    steps.append((gate, new, b[:, 2 * n :]))
                h = new + gate[:, :n] * (h - new)
                states[way, t + 1] = h
        h = np.concatenate([states[0, 1:], states[1, :0:-1]], 2)
        look = np.tanh(h @ p["look"])
        e = np.where(there, look @ p["weigh"], -30)
        e = np.exp(e - e.max(0))
        a = e / e.sum(0)
        z = np.einsum("tn,tnk->nk", a, h)
        out = {"score": _sigmoid(z @ p["judge"] + p["prior"])}
        return out | {"states": states, "steps": steps, "h": h, "look": look, "a": a, "z": z} if keep else out

    def slopes(self, vectors: np.ndarray, seen: np.ndarray, off: np.ndarray, f: dict) -> tuple[dict, np.ndarray]:
        """Slopes of the loss for all weights and for the word vectors; `off` is its slope for each window's logit."""
        p, n = self.p, self.hidden
        s = {k: np.zeros_like(v) for k, v in p.items() if k != "parts"}
        s["judge"], s["prior"] = f["z"].T @ off, off.sum(keepdims=True)
        dz = off[:, None] * p["judge"]
        da = np.einsum("nk,tnk->tn", dz, f["h"])
        de = f["a"] * (da - (f["a"] * da).sum(0))
        dlook = de[:, :, None] * p["weigh"] * (1 - f["look"] ** 2)
        s["weigh"] = np.einsum("tn,tnk->k", de, f["look"])
        s["look"] = np.einsum("tnk,tnj->kj", f["h"], dlook, optimize=True)
        dh_all = f["a"][:, :, None] * dz + dlook @ p["look"].T
        dvectors = np.zeros_like(vectors)
        for way in (0, 1):
            carry = np.zeros_like(f["states"][0, 0])
            dx = np.zeros((WINDOW, seen.shape[1], 3 * n), np.float32)
            for t in reversed(range(WINDOW)):
                at = t if way == 0 else WINDOW - 1 - t
                gate, new, b = f["steps"][way * WINDOW + t]
                before = f["states"][way, t]
                dh = carry + dh_all[at, :, way * n : (way + 1) * n]
                update, reset = gate[:, :n], gate[:, n:]
                dnew = dh * (1 - update) * (1 - new**2)
                dgate = np.concatenate([dh * (before - new), dnew * b], 1) * gate * (1 - gate)
                dback = np.concatenate([dgate, dnew * reset], 1)
                dx[at] = np.concatenate([dgate, dnew], 1)
                s["back"][way] += before.T @ dback
                carry = dh * update + dback @ p["back"][way].T
            flat, rows = seen.ravel(), dx.reshape(-1, 3 * n)
            s["gates"][way] = rows.sum(0)
            per_word = np.stack([np.bincount(flat, rows[:, k], len(vectors)) for k in range(3 * n)], 1).astype(np.float32)
            s["into"][way] = vectors.T @ per_word
            dvectors += per_word @ p["into"][way].T
        return s, dvectors

    def text_scores(self, words: np.ndarray, firsts: np.ndarray, vectors: np.ndarray, batch: int = 8_192) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Worst window's score of each text; also all windows: first words, texts and scores."""
        starts, text = windows(firsts)
        scores = np.concatenate([np.zeros(0, np.float32)] + [self.forward(vectors, window_words(words, firsts, starts[k : k + batch], text[k : k + batch]))["score"] for k in range(0, len(starts), batch)])
        worst = np.maximum.reduceat(scores, np.flatnonzero(np.append(True, text[1:] != text[:-1]))) if len(text) else scores
        return worst, starts, text, scores

    def fit(self, words, firsts, owners, numbers, labels, weights, lean, rounds: int = 6, steps: int = 40, batch: int = 256, rate: float = 0.01, decay: float = 1e-5) -> GatedNetwork:
        """Learn from each text's worst windows, chosen anew in each round of at least `steps` steps.

        `labels` and `weights` go by text; `lean` says how much more often
        each part stands in toxic texts, as a logarithm, and is where its
        vector starts.
        """
        draw = np.random.default_rng(11)
        self.p["parts"][:, 0] = lean
        count = int(words.max(initial=0)) + 1
        starts, text = windows(firsts)
        hints = np.bincount(owners, lean[numbers], count)
        scores = np.add.reduce(hints[window_words(words, firsts, starts, text)], 0)
        m, v = ({k: np.zeros_like(w) for k, w in self.p.items()} for _ in range(2))
        done = 0
        for turn in range(rounds):
            if turn:
                scores = self.text_scores(words, firsts, self.vectors(owners, numbers, count))[3]
            order = np.lexsort((-scores, text))
            place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
            # Of a clean text every window is clean; of a toxic one the worst is toxic.
            chosen = order[(place == 0) | ((place < 3) & (labels[text[order]] == 0))]
            size = max(1, len(chosen) // batch)
            order = [some for _ in range(-(-steps // size)) for some in np.array_split(draw.permutation(chosen), size)]
            for step, some in enumerate(order):
                seen = window_words(words, firsts, starts[some], text[some])
                used, back = np.unique(seen, return_inverse=True)
                back = back.reshape(seen.shape)
                if used[0]:
                    used, back = np.append(0, used), back + 1
                mine = np.flatnonzero(np.isin(owners, used))
                inside, own = np.searchsorted(used, owners[mine]), numbers[mine]
                vectors = self.vectors(inside, own, len(used))
                f = self.forward(vectors, back, keep=True)
                off = ((f["score"] - labels[text[some]]) * weights[text[some]] / len(some)).astype(np.float32)
                slopes, dvectors = self.slopes(vectors, back, off, f)
                rows = dvectors[inside]
                slopes["parts"] = np.stack([np.bincount(own, rows[:, k], len(self.p["parts"])) for k in range(rows.shape[1])], 1)
                done += 1
                for k, slope in slopes.items():
                    slope = slope + decay * self.p[k]
                    m[k] += 0.1 * (slope - m[k])
                    v[k] += 0.002 * (slope**2 - v[k])
                    self.p[k] -= (rate * (1 - (turn + step / len(order)) / rounds) * (m[k] / (1 - 0.9**done)) / (np.sqrt(v[k] / (1 - 0.998**done)) + 1e-7)).astype(np.float32)
        return self


class ToxicityModel:
    """A fitted network with the parts it knows."""

    def __init__(self, parts: np.ndarray, network: GatedNetwork):
        self.vocabulary, self.network = Vocabulary(parts), network

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        words, firsts, owners, numbers = self.vocabulary.encode(data, offsets)
        return self.network.text_scores(words, firsts, self.network.vectors(owners, numbers, int(words.max(initial=0)) + 1))[0]


def _part_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts each part stands."""
    for rows, data, offsets in chunks(batches):
        words, firsts, owners, parts = word_parts(data, offsets)
        if not len(words):
            continue
        known, number = np.unique(parts, return_inverse=True)
        order = np.argsort(owners, kind="stable")
        first = np.searchsorted(owners[order], np.arange(int(words.max()) + 2))
        toxic = np.asarray(rows.column("label")).astype(np.int64)
        counts = np.zeros((2, len(known)), np.int64)
        for k, (a, b) in enumerate(zip(firsts[:-1], firsts[1:], strict=True)):
            mine = np.unique(words[a:b])
            sizes = first[mine + 1] - first[mine]
            at = np.repeat(first[mine] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            counts[toxic[k], np.unique(number[order[at]])] += 1
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(counts[0]), pa.array(counts[1])], ["part", "clean", "toxic"])


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most FIT_DOCUMENTS toxic and as many clean documents outside the held-out third.

    Takes documents (doc_id, text) and labels (doc_id, toxic). Rows with a
    null id or label teach nothing; a document labelled more than once counts
    by the mean of its labels, and one stored more than once by its first text
    in order. The choice is by a hash of the id; the weights of both kinds
    keep their shares among all labels. Whole texts are used. Without two
    different labels, all texts get about the one label's likelihood.
    """
    known = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg((F.avg("toxic") >= 0.5).cast("int").alias("label")).where(~held_out(F.col("doc_id"))))
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS) for k in (0, 1)]
    texts = (documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
             .groupBy("doc_id", "label").agg(F.min("text").alias("text")).orderBy("doc_id"))
    texts = tables.settled(texts, "toxicity-texts")
    size = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(size) < 2:
        network = GatedNetwork(0)
        network.p["judge"][:] = 0
        share = (size.get(1, 0) + 0.5) / (sum(size.values()) + 1)
        network.p["prior"][:] = np.log(share / (1 - share))
        return ToxicityModel(np.zeros(0, np.uint64), network)
    counts = texts.mapInArrow(_part_counts, "part long, clean long, toxic long").groupBy("part").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    total = size[0] + size[1]
    telling = F.expr(f"abs(toxic / {size[1]} - clean / {size[0]}) / sqrt((toxic + clean + 1) / {total})")
    best = counts.where(F.col("clean") + F.col("toxic") >= SEEN).orderBy(telling.desc(), "part").limit(VOCABULARY).toPandas()
    parts = best["part"].to_numpy(np.int64).view(np.uint64)
    lean = np.log((best["toxic"] + 0.5) / (size[1] + 1)) - np.log((best["clean"] + 0.5) / (size[0] + 1))
    vocabulary = Vocabulary(parts)

    def encode(batches):
        for rows, data, offsets in chunks(batches):
            words, firsts, owners, numbers = vocabulary.encode(data, offsets)
            columns = np.asarray(rows.column("label")).astype(np.int32), words.astype(np.int32), firsts.astype(np.int64), owners.astype(np.int32), numbers
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").slice(0, 1).cast(pa.string()), *(pa.array([c.tobytes()], pa.binary()) for c in columns)], ["first", "labels", "words", "firsts", "owners", "numbers"])

    held, word, place = [], 0, 0
    for row in sorted(texts.mapInArrow(encode, "first string, labels binary, words binary, firsts binary, owners binary, numbers binary").collect()):
        label, words, owners, numbers = (np.frombuffer(row[c], np.int32) for c in ("labels", "words", "owners", "numbers"))
        firsts = np.frombuffer(row["firsts"], np.int64)
        held.append((label, words + word, firsts[:-1] + place, owners + word, numbers))
        word, place = word + int(words.max(initial=0)), place + len(words)
    label, words, firsts, owners, numbers = (np.concatenate(x) for x in zip(*held, strict=True))
    weights = np.array([shares[k] / sum(shares.values()) * total / size[k] for k in (0, 1)])[label]
    network = GatedNetwork(len(parts)).fit(words, np.append(firsts, place), owners, numbers, label, weights, np.append(0, np.clip(lean, -4, 4)).astype(np.float32))
    return ToxicityModel(parts, network)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every row's whole text, 0 to 1: (doc_id, score).

    Other columns are ignored; ids may repeat or be null. Null and empty
    texts are one window without words. In texts over CHUNK_BYTES, windows
    start anew about every CHUNK_BYTES, so that no text fills a task's memory.
    """
    def run(batches):
        worst = 0.0
        for rows, data, offsets, last in pieces(batches, ~LETTERS[LOWER]):
            scores = np.maximum(model.score(data, offsets).astype(np.float64), worst)
            worst = 0.0 if last else float(scores[0])
            if last:
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity and predicted label of every document."""
    documents = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, fit_toxicity(documents, tables.read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
