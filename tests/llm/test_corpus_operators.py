"""Corpus operators against brute force on small made-up texts.

The texts, credentials among them, are random words and letters made here.
"""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import decontamination, html_text, language_model, mixture, quality_classifier, quality_rules, repeated_text, secrets, similarity_join, tokens

SPACED, LETTERS = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, start string"


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, odd white space, long, empty and null texts; unusual letters."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeéßñ日🙂") for _ in range(draw.randint(1, 7))) for _ in range(400)] + ["the", "of", "and", "to"] * 30
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    passage, base = prose(40), prose(150).split()
    texts = [None, "", " \n\t ", "one", "One two", "one two", prose(3), prose(9000)]
    for k in range(80):
        near = list(base)
        for _ in range(k % 6):
            near[draw.randrange(len(near))] = draw.choice(words)
        texts += [" ".join(near), prose(draw.randint(20, 90)) + "\n" + passage + " " + prose(10), prose(draw.randint(1, 200)).upper()]
    return [(k, t, draw.choice(["en", "fr", None]), draw.choice(["a", "b", None]), None, "x") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def odd(spark, documents):
    """Null and repeated ids, whole repeated rows."""
    extra = spark.createDataFrame([(None, "one two three", None, None, 1, "x"), (None, None, None, None, 1, "x"), (5, "another text", "en", "a", 1, "x")], DOCUMENTS)
    return documents.union(extra).union(documents.where("doc_id < 12"))


def test_similar_documents_find_every_group(documents, rows):
    sets = {}
    for k, text, *_ in rows:
        words = SPACED.findall(lower(text))
        sets[k] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    root = {k: k for k in sets}
    find = lambda k: k if root[k] == k else find(root[k])
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_documents(documents, 4, 85).collect()}
    assert found == {k: (len(sets[k]), find(k)) for k in sets}


def test_pairs_dealt_to_different_tasks_are_linked(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "SALTED", 1)
    texts = [" ".join(f"w{k}x{i}" for i in range(60)) + end for k in range(20) for end in ("", " more")]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.component_id for r in similarity_join.similar_documents(df).collect()}
    assert found == {k: k - k % 2 for k in range(40)}


def test_one_document_of_each_group_stays(odd):
    groups = similarity_join.similar_documents(odd)
    assert groups.count() == odd.count()
    kept = similarity_join.one_of_each(odd, groups)
    again = similarity_join.similar_documents(kept).where("n_shingles > 0")
    assert kept.columns == odd.columns
    assert again.count() == again.select("component_id", "text_key").distinct().count() == groups.where("n_shingles > 0 and first").select("doc_id", "text_key").distinct().count()


def test_benchmark_passages(spark, odd, documents, rows):
    items = [(1, " ".join((rows[9][1] or "").replace("\n", " ").split()[-45:])), (2, "One, two!"), (3, None), (None, rows[7][1][:400]), (4, "..."), (1, "one two three")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = collections.defaultdict(set)
    for k, text in items:
        words = LETTERS.findall(lower(text))
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i : i + n])].add("" if k is None else str(k))
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.shared_passages(documents, benchmark).collect()}
    for k, text, *_ in rows:
        words, hit, by = LETTERS.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    by |= windows[tuple(words[i : i + n])]
        assert found[k] == (len(words), len(hit), sorted(by))
    assert decontamination.shared_passages(odd, benchmark).count() == odd.count()
    assert decontamination.drop_contaminated(odd, benchmark.limit(0)).count() == odd.count()


def test_repeated_bytes(spark, documents, rows):
    spans = {r.doc_id: r.spans for r in repeated_text.repeated_spans(documents).join(documents.select(repeated_text.document_key().alias("key"), "doc_id"), "key").collect()}
    seen = set()
    for k, text, *_ in rows:
        raw, marks = (text or "").encode(), set()
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                marks.update(range(i, i + 100))
            seen.add(raw[i : i + 100])
        assert {i for s in spans.get(k, []) for i in range(s.a, s.b)} == marks


def test_quality_measures(documents, rows):
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in quality_rules.measure(documents).collect()}
    for k, text, *_ in rows:
        words, lines = SPACED.findall(text or ""), [x for x in (text or "").split("\n") if SPACED.search(x)]
        threes = list(zip(words, words[1:], words[2:], strict=False))
        often = collections.Counter(threes)
        repeated = {i + j for i, x in enumerate(threes) if often[x] > 1 for j in range(3)}
        assert found[k] == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_quality_verdicts_of_odd_rows(odd):
    judged = quality_rules.judge(quality_rules.measure(odd))
    assert judged.count() == odd.count() and judged.where("kept is null or base_failed is null").isEmpty()


def test_secrets_are_found_and_hidden(spark):
    draw = random.Random(3)
    made_up = "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(44))
    texts = ["🙂 Password: 'hunter22' end", "token=abc x", f"see {made_up} here", "AKIA" + "X7" * 10, "0123456789abcdef" * 2 + " tail", None, "", "plain-words-in-a-long-slug-name-2024"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = [*secrets.SHAPES, "random"]
    found = {r.doc_id: [(kinds[s.kind], s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(df).collect()}
    assert found == {0: [("assign", 2, 21)], 1: [], 2: [("random", 4, 48)], 3: [("access", 0, 24)], 4: [("hex", 0, 32)], 5: [], 6: [], 7: []}
    hidden = {r.doc_id: r.text for r in secrets.redact(df).collect()}
    assert hidden[0] == "🙂 [secret]' end" and hidden[2] == "see [secret] here" and hidden[5] is None and hidden[7] == texts[7]


def test_random_keys_of_every_alphabet_are_found(spark):
    draw = random.Random(8)
    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    lower_case = upper.lower()
    alphabets = [digits + "ABCDEF", upper, lower_case, upper + "234567", upper + digits, lower_case + digits, upper + lower_case, upper + lower_case + digits, upper + lower_case + digits + "+/"]
    # Made-up keys, each alone in its text without a word that announces it.
    texts = [(f"{a[:1]}{len(a)}-{n}", "see " + "".join(draw.choice(a) for _ in range(n)) + " here") for a in alphabets for n in (20, 32, 48, 64) for _ in range(100)]
    found = secrets.find_secrets(spark.createDataFrame(texts, "kind string, text string")).groupBy("kind").agg(F.avg((F.size("secrets") > 0).cast("int")).alias("share")).collect()
    assert len(found) == 4 * len(alphabets) and min(r.share for r in found) >= 0.88, found
    ordinary = ["internationalization", "counterrevolutionaries", "AbstractConfigurationProvider", "Donaudampfschifffahrtsgesellschaft", "docs/getting-started/installation"]
    assert secrets.find_secrets(spark.createDataFrame([(x,) for x in ordinary], "text string")).where("size(secrets) > 0").select("text").collect() == []


def test_quality_classifier_on_held_out_documents(spark):
    draw = random.Random(1)
    words = ["".join(draw.choice("etaoinshr") for _ in range(draw.randint(2, 8))) for _ in range(300)]
    good = lambda: " ".join(draw.choice(words) for _ in range(draw.randint(30, 300))) + "."
    bad = lambda: " ".join(draw.choice(words) + draw.choice(["###", "$$$", "!!"]) for _ in range(draw.randint(30, 300)))
    rows = [(k, good() if k % 3 else bad()) for k in range(300)] + [(900, None), (901, ""), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, labels)).withColumn("out", quality_classifier.held_out(F.col("doc_id"))).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    judged = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored if r.out and r.doc_id is not None and r.doc_id < 300]
    assert len(judged) > 60 and sum(judged) >= 0.95 * len(judged)
    alike = quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, labels.limit(0))).select("score").distinct().count()
    assert alike == 1


def gain_on_known_text(spark, model, text):
    """How much likelier the model finds a text that the corpus repeats than single words do."""
    row = language_model.score(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    return row.score - row.base_score


def test_word_model_scores_texts(spark, documents, odd, rows):
    model = language_model.train(documents)
    tokens = collections.Counter(w for _, text, *_ in rows for w in [*SPACED.findall(lower(text)), None])
    found = {r.doc_id: r for r in language_model.score(documents, model).collect()}
    for k, text, *_ in rows:
        words = [*SPACED.findall(lower(text)), None]
        base = sum(math.log10((tokens[w] + 1) / (sum(tokens.values()) + len(tokens) + 1)) for w in words)
        assert found[k].n_tokens == len(words) == found[k].n_known and found[k].base_score == pytest.approx(base)
    assert gain_on_known_text(spark, model, rows[8][1]) > 0
    assert language_model.score(odd, model).count() == odd.count()
    assert language_model.score(odd, language_model.train(odd.limit(0))).where("score <> 0").isEmpty()


@pytest.mark.parametrize("order", [2, 3, 4])
def test_word_model_uses_all_words_of_its_order(spark, documents, rows, order, monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT_BYTES", 20_000)
    texts = {k: [*SPACED.findall(lower(text)), None] for k, text, *_ in rows}
    runs = lambda words, n: [tuple(([None] * (n - 1) + words)[i : i + n]) for i in range(len(words))]
    values = {order: collections.Counter(x for words in texts.values() for x in runs(words, order))}
    for n in range(order - 1, 0, -1):
        values[n] = collections.Counter(x[1:] for x in {x for words in texts.values() for x in runs(words, n + 1)})
    discounts, total, rest = {}, collections.Counter(), collections.Counter()
    for n, found in values.items():
        discounts[n] = (0, *language_model._discounts([sum(v == c for v in found.values()) for c in (1, 2, 3, 4)]))
        for x, v in found.items():
            total[n, x[:-1]] += v
            rest[n, x[:-1]] += discounts[n][min(v, 3)]

    def chance(x):
        n = len(x)
        lower_order = chance(x[1:]) if n > 1 else 1 / (len(values[1]) + 1)
        if not total[n, x[:-1]]:
            return lower_order
        v = values[n][x]
        return (max(v - discounts[n][min(v, 3)], 0) + rest[n, x[:-1]] * lower_order) / total[n, x[:-1]]

    new = {-1: " ".join(w for w in reversed(texts[8][:-1])), -2: "never seen " + (rows[9][1] or "")}
    texts |= {k: [*SPACED.findall(lower(x)), None] for k, x in new.items()}
    asked = documents.select("doc_id", "text").union(spark.createDataFrame(list(new.items()), "doc_id long, text string"))
    found = {r.doc_id: r.score for r in language_model.score(asked, language_model.train(documents, order)).collect()}
    assert found == pytest.approx({k: sum(math.log10(chance(x)) for x in runs(words, order)) for k, words in texts.items()})


def test_budgets_go_to_siblings_before_ancestors():
    leaves = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000}
    assert mixture.leaf_budgets(leaves, {}, 400, 1) == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 200}
    assert mixture.leaf_budgets(leaves, {("a",): 3.0, ("a", "y"): 0.0}, 400, 2) == {("a", "x"): 20, ("a", "y"): 0, ("b", "x"): 380}
    assert mixture.leaf_budgets({}, {}, 5, 1) == {}


def test_each_leaf_gives_its_budget(odd):
    words = F.size(F.expr(r"filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w != '')"))
    mixed = mixture.mix_sources(odd, ["lang", "source"], {("en",): 3.0}, budget=20_000, epochs=3)
    given = {(r.lang, r.source): r.n for r in mixed.groupBy("lang", "source").agg(F.sum(words).alias("n")).collect()}
    leaves = {(r.lang, r.source): r.n for r in odd.where("text is not null").groupBy("lang", "source").agg(F.sum(words).alias("n")).collect()}
    longest = odd.agg(F.max(words)).first()[0]
    for leaf, wanted in mixture.leaf_budgets(leaves, {("en",): 3.0}, 20_000, 3).items():
        assert wanted - 1e-6 <= given.get(leaf, 0) < wanted + longest
    assert mixed.columns == [*odd.columns, "epoch"] and mixture.mix_sources(odd.limit(0), ["lang"]).isEmpty()


PAGES = {
    "<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><article><h1>Big &amp; small</h1><p>One\n two<br>three</p><div class='ad box'>Buy</div><p>Four</p><section id=comments><p>Nice!</p></section></article><footer>f</footer>": "Big & small\nOne two three\nFour",
    "<body><div class=sidebar>" + "side " * 40 + "</div><div>" + "main text " * 20 + "</div><!-- <p>no</p> --><script>var a='</p>'</script></body>": ("main text " * 20).strip(),
    "<p>a few words": "a few words",
    "": "",
    None: "",
    "<main><p>cut off &am": "cut off &am",
}


BODY = [f"Sentence number {k} of a body that is long enough to matter." for k in range(8)]
PARAGRAPHS = "".join(f"<p>{x}</p>" for x in BODY)


@pytest.mark.parametrize("page", [
    f"<div class='content-sidebar-wrap'><article>{PARAGRAPHS}</article><div class=sidebar>Side</div></div>",
    f"<div class='has-sidebar'><div>{PARAGRAPHS}</div></div>",
    f"<div class='promo-layout'><main>{PARAGRAPHS}</main></div><div class='box related'><p>{BODY[0]}</p></div>",
    f"<form id=page>{PARAGRAPHS}</form>",
])
def test_wrappers_of_the_article_stay(page):
    assert html_text.main_text(page) == "\n".join(BODY)


def test_article_tags_of_teasers_do_not_hide_the_body():
    teasers = "".join(f"<article><h3><a href=x>Teaser {k}</a></h3><p>Blurb {k}</p></article>" for k in range(4))
    assert html_text.main_text(f"{teasers}<div>{PARAGRAPHS}</div>{teasers}") == "\n".join(BODY)
    beside = "<div>All rights reserved by the makers of this page, and by nobody else at all.</div>"
    assert html_text.main_text(f"<article>{PARAGRAPHS}</article>{beside}") == "\n".join(BODY)
    assert html_text.main_text("<article><p>Hi</p></article><div>(c) us</div>") == "Hi"


def test_links_within_the_body_stay():
    links = "".join(f"<li><a href=x>Link {k}</a></li>" for k in range(5))
    found = html_text.main_text(f"<div>{PARAGRAPHS}<p><a href=x>A paragraph of a link</a></p>{PARAGRAPHS}<ul>{links}</ul>{PARAGRAPHS}</div><ul>{links}</ul>")
    assert found.split("\n") == [*BODY, "A paragraph of a link", *BODY, *(f"Link {k}" for k in range(5)), *BODY]


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(k, "u", html, 7) for k, html in enumerate(PAGES)], "page_id long, url string, html string, text long")
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages).collect()}
    assert found == {k: (text, len(text)) for k, text in enumerate(PAGES.values())}


def test_hash_of_nothing_is_stable(spark):
    df = spark.createDataFrame([(1, None)], "doc_id long, text string")
    row = decontamination.shared_passages(df, df.withColumnRenamed("doc_id", "item_id")).first()
    assert (row.n_words, row.n_items, row.items_sha256) == (0, 0, hashlib.sha256(b"").hexdigest())


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    data = np.frombuffer(b"one two " + b"long" * 50 + b" one" + b"two " + b"long" * 50, np.uint8)
    whole, _ = tokens.word_hashes(data, np.array([0, len(data)]), tokens.SPACED)
    monkeypatch.setattr(tokens, "HASHED_BYTES", 7)
    blocks, _ = tokens.word_hashes(data, np.array([0, len(data)]), tokens.SPACED)
    assert blocks.tolist() == whole.tolist()
    assert whole[2] == whole[4] and len(set(whole.tolist())) == 4


def test_groups_of_long_texts_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "COMPARED", 300)
    monkeypatch.setattr(similarity_join, "HELD", 50)
    text = [f"w{k}" for k in range(200)]
    rows = [(n, " ".join(text[:n * 3] + [f"x{n}"] + text[n * 3 + 1 :])) for n in range(30)] + [(99, "w1 w2 w3")]
    groups = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in groups} == {**dict.fromkeys(range(30), 0), 99: 99}
