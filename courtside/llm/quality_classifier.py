"""A document quality classifier that weighs passages by attention.

A document is a bag of passages of `PASSAGE_WORDS` words. Each passage is
encoded from its character classes, word shapes and repetition; gated
attention, learnt from labels of whole documents only, says how much each
passage counts; the weighted sum of the encoded passages gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import tables
from courtside.llm.tokens import SPACED, block_hashes, chunks, inside_texts, ngram_hashes, text_of, word_spans

PASSAGE_WORDS = 64
#: Labelled documents that the classifier is fitted on, at most, and passages of each.
FIT_DOCUMENTS, FIT_PASSAGES = 4_000, 64

#: Byte classes whose shares describe a passage.
CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:'\"()-", b"!?", b"#*$%&<>", b"|", b"\n",
    b"{}[]=\\/_~^`@+", bytes(range(128, 256)),
)
_CLASS = np.full(256, len(CLASSES), np.int64)
for _k, _set in enumerate(CLASSES):
    _CLASS[list(_set)] = _k
FEATURES = len(CLASSES) + 4


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and each text's first passage; a text without words has one of zeros."""
    starts, ends, firsts = word_spans(data, offsets, SPACED)
    counts = np.diff(firsts)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    heads = np.append(0, np.cumsum(passages))
    x = np.zeros((heads[-1], FEATURES), np.float32)
    if not len(starts):
        return x, heads
    text = text_of(firsts)
    place = np.arange(len(starts)) - firsts[text]
    passage = heads[text] + place // PASSAGE_WORDS
    cut = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
    full = passage[cut]
    mean = lambda values: np.add.reduceat(values, cut, dtype=np.float64) / np.diff(np.append(cut, len(starts)))
    # Bytes from a passage's first word up to the next passage's, or to the last word of the text.
    upto = ends[np.append(cut[1:], len(starts)) - 1]
    size = len(CLASSES) + 1
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, starts[cut], 1)
    owner = np.cumsum(inside[:-1]) - 1
    ok = owner >= 0
    shares = np.bincount(owner[ok] * size + _CLASS[data[ok]], minlength=len(cut) * size).reshape(-1, size)[:, :-1]
    x[full, : size - 1] = shares / np.maximum(1, upto - starts[cut])[:, None]
    words = block_hashes(data, starts, ends)
    same = np.zeros(len(words))
    same[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    again = np.zeros(len(words))
    at = np.flatnonzero(inside_texts(firsts, 3))
    if len(at):
        triples = ngram_hashes(words, 3)[at] ^ (text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, back, often = np.unique(triples, return_inverse=True, return_counts=True)
        again[at] = often[back] > 1
    x[full, size - 1] = mean((ends - starts).astype(np.float64)) / 10
    x[full, size] = mean(same)
    x[full, size + 1] = mean(again)
    x[full, size + 2] = np.log1p(np.diff(np.append(cut, len(starts)))) / 4
    return x, heads


class AttentionClassifier:
    """Gated attention over encoded passages; small enough to ship with every task."""

    def __init__(self, hidden: int = 16, gates: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)
        shape = {"encode": (FEATURES + 1, hidden), "tanh": (hidden, gates), "gate": (hidden, gates), "weigh": (gates,), "judge": (hidden,)}
        self.p = {k: draw.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shape.items()} | {"prior": np.zeros(1)}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def _forward(self, x: np.ndarray, heads: np.ndarray) -> dict:
        p, cut, text = self.p, heads[:-1], np.repeat(np.arange(len(heads) - 1), np.diff(heads))
        x = np.hstack([np.clip((x - self.mean) / self.scale, -8, 8), np.ones((len(x), 1))])
        h = np.tanh(x @ p["encode"])
        t, g = np.tanh(h @ p["tanh"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        e = (t * g) @ p["weigh"]
        e = np.exp(e - np.maximum.reduceat(e, cut)[text])
        a = e / np.add.reduceat(e, cut)[text]
        z = np.add.reduceat(a[:, None] * h, cut)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "text": text, "score": 1 / (1 + np.exp(-np.clip(z @ p["judge"] + p["prior"], -30, 30)))}

    def score(self, x: np.ndarray, heads: np.ndarray) -> np.ndarray:
        return self._forward(x, heads)["score"]

    def fit(self, x: np.ndarray, heads: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02, decay: float = 1e-4) -> AttentionClassifier:
        """Full-batch Adam on the log loss of document labels."""
        if not len(labels) or labels.min() == labels.max():
            # Nothing to tell apart: every text gets the one label's likelihood.
            self.p["judge"][:] = 0
            share = (labels.sum() + 0.5) / (len(labels) + 1)
            self.p["prior"][:] = np.log(share / (1 - share))
            return self
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        cut, p = heads[:-1], self.p
        m, v = ({k: np.zeros_like(w) for k, w in p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            f = self._forward(x, heads)
            off = (f["score"] - labels) / len(labels)
            dz = off[:, None] * p["judge"]
            da = (dz[f["text"]] * f["h"]).sum(1)
            de = f["a"] * (da - np.add.reduceat(f["a"] * da, cut)[f["text"]])
            dgate = de[:, None] * p["weigh"]
            dt, dg = dgate * f["g"] * (1 - f["t"] ** 2), dgate * f["t"] * f["g"] * (1 - f["g"])
            dh = f["a"][:, None] * dz[f["text"]] + dt @ p["tanh"].T + dg @ p["gate"].T
            slopes = {"encode": f["x"].T @ (dh * (1 - f["h"] ** 2)), "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg, "weigh": (f["t"] * f["g"]).T @ de, "judge": f["z"].T @ off, "prior": off.sum(keepdims=True)}
            for k, slope in slopes.items():
                slope = slope + decay * p[k]
                m[k] = 0.9 * m[k] + 0.1 * slope
                v[k] = 0.999 * v[k] + 0.001 * slope**2
                p[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
        return self


def held_out(doc_id: Column) -> Column:
    """The third of documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _encode_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in chunks(batches):
        x, heads = passage_features(data, offsets)
        bags = []
        for a, b in zip(heads[:-1], heads[1:], strict=True):
            take = np.unique(np.linspace(a, b - 1, min(b - a, FIT_PASSAGES)).astype(int))
            bags.append(x[take].tobytes())
        yield pa.RecordBatch.from_arrays([rows.column("label"), pa.array(bags, pa.binary())], ["label", "bag"])


def fit_quality(documents: DataFrame, labels: DataFrame) -> AttentionClassifier:
    """Fit on at most FIT_DOCUMENTS labelled documents outside the held-out third.

    Takes documents (doc_id, text) and labels (doc_id, quality). Rows with a
    null id or label teach nothing; a document labelled more than once counts
    by the mean of its labels, and one stored more than once by its first text
    in order. The choice of documents is by a hash of their
    id, so it is the same each time. Without two different labels the scores
    are all alike.
    """
    known = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("double").alias("label"))
             .where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(known), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    rows = sorted((r.label, bytes(r.bag)) for r in texts.mapInArrow(_encode_passages, "label double, bag binary").toLocalIterator())
    bags = [np.frombuffer(bag, np.float32).reshape(-1, FEATURES) for _, bag in rows]
    heads = np.append(0, np.cumsum([len(b) for b in bags])).astype(int)
    return AttentionClassifier().fit(np.vstack(bags) if bags else np.zeros((0, FEATURES)), heads, np.array([label for label, _ in rows]))


def score_quality(documents: DataFrame, model: AttentionClassifier) -> DataFrame:
    """Add `score`, 0 to 1, to every row; higher is more likely good.

    Whole texts are scored; null and empty texts are one passage of nothing.
    All columns stay, but an earlier `score` is replaced.
    """
    kept = documents.drop("score")

    def run(batches):
        for rows, data, offsets in chunks(batches, "_text"):
            yield pa.RecordBatch.from_arrays([rows.column("kept"), pa.array(model.score(*passage_features(data, offsets)), pa.float64())], ["kept", "score"])

    packed = kept.select(F.struct(*(F.col(f"`{c}`") for c in kept.columns)).alias("kept"), F.col("text").cast("string").alias("_text"))
    return packed.mapInArrow(run, f"kept {packed.schema['kept'].dataType.simpleString()}, score double").select("kept.*", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and predicted label of every document."""
    documents = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(documents, tables.read(spark, data_dir, "labels"))
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
