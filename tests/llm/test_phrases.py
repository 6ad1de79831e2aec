"""Phrases against a count in plain Python, on small made-up texts."""

import collections
import random
import re

import pytest

from courtside.llm import phrases

DOCUMENTS = "text string, lang string, word string, f long"


def plainly(rows, least, kept, covered):
    counts, n = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang, *_ in rows:
        lang = lang or "und"
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= covered * f[q]}
        ranked = []
        for p in often.keys() - gone:
            score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found |= {(lang, rank, p.decode(), -a, left, right, n[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(ranked)[:kept], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Two languages that share words, odd signs, empty and null texts, one phrase in a third of all texts, one long text."""
    draw = random.Random(2)
    words = ["de", "en", "und", "New", "york", "çà", "日本", "a b", "x-y"] + [f"w{k}" for k in range(30)]
    text = lambda size: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", ".\n", "\r"]) for _ in range(size))
    rows = [(text(draw.randint(0, 60)) + ("new york city" if k % 3 == 0 else ""), draw.choice(["de", "en", None]), "x", k) for k in range(400)]
    return rows + [(None, "de", "x", 1), ("", None, "x", 1), (" \n.,", "en", "x", 1), (text(30_000), "en", "x", 1)] + rows[:20]


@pytest.mark.parametrize("merged", [1_500_000, 700])
def test_phrases_match_a_plain_count(spark, rows, monkeypatch, merged):
    # With small buckets, pairs of common words are spread over several.
    monkeypatch.setattr(phrases, "MERGED", merged)
    monkeypatch.setattr(phrases, "GATHERED", 5_000)
    df = spark.createDataFrame(rows, DOCUMENTS).repartition(4)
    for least, kept, covered in ((10, 2_000, 50), (3, 25, 90)):
        assert {tuple(r) for r in phrases.collocations(df, least, kept, covered).collect()} == plainly(rows, least, kept, covered)


def test_tables_without_words_have_no_phrases(spark):
    for rows in ([], [(None, None, "x", 1), ("", "en", "x", 1)]):
        assert phrases.collocations(spark.createDataFrame(rows, DOCUMENTS)).count() == 0
