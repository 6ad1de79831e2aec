"""Find credentials in texts: known shapes, and tokens that look random.

Known shapes are regular expressions. Any other long token is put through a
battery of randomness tests for the encoding it seems to have: chi-squared
uniformity over the alphabet, runs above and below its middle, serial
correlation, and whether its letters are mostly those that are common in
words, which tells long words from keys of letters. A token counts as secret unless the tests reject randomness,
with the false-discovery rate held over the tokens of a text and more trust
in longer ones. Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import tables

#: Kinds of known shapes, in the order that ties are listed in; the group whose length counts, and its least.
SHAPES = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: Tokens for the test battery; those without a letter are left out.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings by their characters, from narrow to wide: the alphabet in order of value.
ENCODINGS = {
    "^[0-9a-fA-F]+$": _DIGITS + "abcdef",
    "^[A-Z]+$": _UPPER,
    "^[a-z]+$": _LOWER,
    "^[A-Z2-7=]+$": _UPPER + "234567",
    "^[a-z2-7=]+$": _LOWER + "234567",
    "^[A-Z0-9]+$": _DIGITS + _UPPER,
    "^[a-z0-9]+$": _DIGITS + _LOWER,
    "^[A-Za-z]+$": _UPPER + _LOWER,
    "^[A-Za-z0-9]+$": _UPPER + _LOWER + _DIGITS,
    "": _UPPER + _LOWER + _DIGITS + "+/",
}
#: Letters from common to rare in words of languages with Latin script.
COMMON_LETTERS = "eaintrsoldcumhpgbfvkwzyjxq"
#: Share of random tokens that may be taken for ordinary ones.
FALSE_DISCOVERIES = 0.03

_NONE = "cast(array() as array<struct<start:int,kind:int,end:int,value:string>>)"


def _text(value: str) -> str:
    """A SQL literal of any text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _let(value: str, name: str, body: str) -> str:
    """SQL that computes `value` once and uses it in `body` under a name."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _spans(kind: int, pattern: str, group: int = 0, least: int = 0) -> str:
    """Matches of a pattern in `text`, left to right, with their places in code points.

    The texts between matches come from a split by the same pattern, so adding
    up lengths gives every place.
    """
    pattern = _text(pattern)
    parts = f"arrays_zip(split(text, {pattern}), regexp_extract_all(text, {pattern}, 0), regexp_extract_all(text, {pattern}, {group}))"
    step = ("named_struct('at', a.at + length(m.`0`) + coalesce(length(m.`1`), 0), 'out', if(coalesce(length(m.`2`), -1) >= "
            f"{max(least, 0)}, concat(a.out, array(named_struct('start', a.at + length(m.`0`), 'kind', {kind}, 'end', a.at + length(m.`0`) + length(m.`1`), 'value', m.`1`))), a.out))")
    return f"if(text rlike {pattern}, aggregate({parts}, named_struct('at', 0, 'out', {_NONE}), (a, m) -> {step}, a -> a.out), {_NONE})"


def _two_sided(z: str) -> str:
    """Two-sided normal tail, by the logistic approximation."""
    return _let(f"abs({z})", "u", "2 / (1 + exp(least(700D, 1.5976 * u + 0.07056 * u * u * u)))")


def _random_doubt(token: str) -> str:
    """Chance, at most 1, that a random token of this length and encoding would look as ordered."""
    patterns = list(ENCODINGS.items())
    alphabet = "case " + " ".join(f"when {token} rlike {_text(p)} then {_text(a)}" for p, a in patterns[:-1]) + f" else {_text(patterns[-1][1])} end"
    clean = _let(alphabet, "abc", f"named_struct('k', length(abc), 'v', filter(transform(split(translate(if(length(abc) = 16, lower({token}), {token}), '-_=', '+/'), ''), c -> instr(abc, c) - 1), v -> v >= 0), "
                 f"'w', if(length(abc) = 16, array(), filter(transform(split(lower({token}), ''), c -> instr('{COMMON_LETTERS}', c)), w -> w > 0)))")
    same = "aggregate(array_distinct(t.v), 0D, (a, c) -> a + pow(size(t.v) - size(array_remove(t.v, c)), 2))"
    fit = f"(pow(greatest(0D, {same} * t.k / size(t.v) - size(t.v)) / (t.k - 1), 1 / 3D) - 1 + 2 / (9D * (t.k - 1))) / sqrt(2 / (9D * (t.k - 1)))"
    turns = "aggregate(zip_with(slice(t.v, 1, size(t.v) - 1), slice(t.v, 2, size(t.v)), (a, b) -> if((2 * a < t.k) = (2 * b < t.k), 0, 1)), 0, (s, x) -> s + x)"
    runs = f"(2 * {turns} - (size(t.v) - 1)) / sqrt(greatest(1, size(t.v) - 1))"
    lagged = "aggregate(zip_with(slice(t.v, 1, size(t.v) - 1), slice(t.v, 2, size(t.v)), (a, b) -> (a - (t.k - 1) / 2D) * (b - (t.k - 1) / 2D)), 0D, (s, x) -> s + x)"
    serial = f"{lagged} / ((t.k * t.k - 1) / 12D) / sqrt(greatest(1, size(t.v) - 1))"
    uneven = _let(fit, "f", f"if(f > 0, {_two_sided('f')} / 2, 1D)")
    # Places of random letters in the order of commonness have mean 13.5 and deviation 7.5.
    common = "aggregate(t.w, 0D, (a, w) -> a + 13.5D - w) / 7.5D / sqrt(greatest(1, size(t.w)))"
    wordlike = _let(common, "f", f"if(f > 0, {_two_sided('f')} / 2, 1D)")
    return _let(clean, "t", f"if(size(t.v) < 16, 0D, least(1D, if(t.k = 16, 3, 4) * least({uneven}, {_two_sided(runs)}, {_two_sided(serial)}, {wordlike})))")


def _random_tokens(kind: int) -> str:
    """Tokens that pass the battery, apart from those in known spans.

    Benjamini and Hochberg's rule over the tokens of a text: those it rejects
    are ordinary. A token's doubt is weighed by its length against the mean,
    as tests of longer tokens say more.
    """
    mixed = f"filter({_spans(kind, TOKEN)}, t -> t.value rlike '[A-Za-z]' and not exists(known, b -> b.start < t.end and t.start < b.end))"
    tested = f"transform(tokens, t -> named_struct('doubt', {_random_doubt('t.value')} * mean / length(t.value), 't', t))"
    rejected = f"aggregate(transform(tests, (x, i) -> if(x.doubt <= {FALSE_DISCOVERIES} * (i + 1) / size(tests), i + 1, 0)), 0, (a, i) -> greatest(a, i))"
    passed = _let(rejected, "n", "transform(slice(tests, n + 1, size(tests)), x -> x.t)")
    mean = "aggregate(tokens, 0D, (a, t) -> a + length(t.value)) / greatest(1, size(tokens))"
    return _let(mixed, "tokens", f"if(size(tokens) = 0, {_NONE}, {_let(mean, 'mean', _let(f'sort_array({tested})', 'tests', passed))})")


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add `known` and `secrets` to every row: spans of known shapes, and those with random tokens.

    A span is start, kind (its number in SHAPES, then random tokens), end and
    value, in code points of the whole text with the end exclusive. Null and
    empty texts have none. Columns of those two names are replaced.
    """
    kept = documents.drop("known", "secrets")
    known = "concat(" + ", ".join(_spans(k, *shape) for k, shape in enumerate(SHAPES.values())) + ")"
    spans = _let("coalesce(cast(`text` as string), '')", "text", _let(f"sort_array({known})", "known", f"named_struct('known', known, 'secrets', sort_array(concat(known, {_random_tokens(len(SHAPES))})))"))
    return kept.withColumn("_spans", F.expr(spans)).select("*", "_spans.*").drop("_spans")


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace each run of secret characters in `text` by a mark; a null text stays null."""
    found = find_secrets(documents)
    joined = ("aggregate(secrets, named_struct('upto', 0, 'out', ''), (a, s) -> named_struct('upto', greatest(a.upto, s.end), 'out', "
              f"if(s.start >= a.upto, concat(a.out, substring(text, a.upto + 1, s.start - a.upto), {_text(mark)}), a.out)), a -> concat(a.out, substring(text, a.upto + 1)))")
    return found.withColumn("text", F.expr(f"if(size(secrets) = 0, text, {joined})")).drop("known", "secrets")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and where they are."""
    found = find_secrets(tables.read(spark, data_dir, "documents").select("doc_id", "text"))
    names = ", ".join(f"'{k}'" for k in [*SHAPES, "random"])
    listed = lambda c: f"array_join(transform({c}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(known, s -> s.kind = {k})) as long)").alias(f"n_{name}") for k, name in enumerate(SHAPES)]
    return found.select("doc_id", *counts, F.expr(f"sha2({listed('known')}, 256)").alias("base_sha256"), F.expr(listed("secrets")).alias("spans"))
