"""The toxicity network on texts of made-up words; forms of one made-up root stand for toxic ones."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtside.llm import tokens
from courtside.llm.quality_classifier import held_out
from courtside.llm.toxicity import WINDOW, GatedNetwork, fit_toxicity, score_toxicity, windows


def test_slopes_match_small_steps():
    draw = np.random.default_rng(1)
    network = GatedNetwork(5, width=3, hidden=2)
    network.p = {k: draw.normal(0, 0.5, v.shape) for k, v in network.p.items()}
    vectors, seen = draw.normal(size=(6, 3)), draw.integers(0, 6, (WINDOW, 4))
    labels = np.array([0, 1, 1, 0])
    loss = lambda: -np.log(np.abs(1 - labels - network.forward(vectors, seen)["score"].astype(float))).sum()
    f = network.forward(vectors, seen, keep=True)
    slopes, dvectors = network.slopes(vectors, seen, f["score"] - labels, f)
    for weights, slope in [*((network.p[k], s) for k, s in slopes.items()), (vectors, dvectors)]:
        at = tuple(draw.integers(0, n) for n in weights.shape)
        old, around = weights[at], []
        for step in (1e-2, -1e-2):
            weights[at] = old + step
            around.append(loss())
        weights[at] = old
        assert slope[at] == pytest.approx((around[0] - around[1]) / 2e-2, rel=0.02, abs=2e-3)


def test_every_word_lies_in_a_window():
    for counts in ([0, 1, WINDOW, WINDOW + 1, 100], [0], [500]):
        firsts = np.append(0, np.cumsum(counts))
        starts, text = windows(firsts)
        assert set(text) == set(range(len(counts)))
        covered = {w for a, t in zip(starts, text, strict=True) for w in range(a, min(a + WINDOW, firsts[t + 1]))}
        assert covered == set(range(sum(counts)))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    syllables = ["ba", "ro", "ti", "lu", "nem", "sof", "ke", "di"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 4)))
    rows = []
    for k in range(700):
        words = [word() for _ in range(draw.randint(5, 150))]
        if k % 5 == 0:
            for _ in range(3):
                words.insert(draw.randint(0, len(words)), "grolv" + word())
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    return rows


def test_long_texts_are_scored_in_pieces(texts, monkeypatch):
    monkeypatch.setattr(tokens, "CHUNK_BYTES", 500)
    rows = [texts[1][1], "", None, " ".join(t for _, t, _ in texts[:20]), "x" * 1_700 + " y", texts[2][1]]
    found, whole = [], b""
    for batch, data, offsets, last in tokens.pieces(iter([pa.record_batch({"text": rows})]), ~tokens.LETTERS):
        whole += data.tobytes()
        assert offsets[-1] == len(data) and (last or data[-1] == 32)
        found += batch.column("text").to_pylist() if last else []
    assert found == rows and whole == "".join(t or "" for t in rows).encode()


def test_held_out_texts_are_told_apart_by_root(spark, texts):
    documents = spark.createDataFrame([(k, t, "x") for k, t, _ in texts], "doc_id long, text string, score string").repartition(3)
    labels = spark.createDataFrame([(k, y) for k, _, y in texts] + [(None, 1), (1, None), (9_999, 1)], "doc_id long, toxic int")
    model = fit_toxicity(documents, labels)
    scored = score_toxicity(documents, model).where(held_out(F.col("doc_id"))).collect()
    assert len(scored) > 150 and np.mean([(r.score >= 0.7) == (r.doc_id % 5 == 0) for r in scored]) > 0.97
    # Bad words count wherever they stand in a long text; empty texts have a score too.
    clean = " ".join(t for _, t, y in texts if not y)
    bad = " grolvbati ro grolvrolu grolvke "
    odd = [(1, clean), (2, clean + bad), (2, bad + clean), (None, None), (3, ""), (4, "?!")]
    found = [r.score for r in score_toxicity(spark.createDataFrame(odd, "doc_id long, text string").coalesce(1), model).collect()]
    assert [s >= 0.7 for s in found] == [False, True, True, False, False, False], found


def test_without_two_labels_all_texts_score_alike(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0), (2, 0)]):
        model = fit_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert len({r.score for r in score_toxicity(documents, model).collect()}) == 1
    assert score_toxicity(documents.limit(0), model).count() == 0
