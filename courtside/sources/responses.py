"""Landed service responses: validation, the counting response of a pull,
and typed rows parsed from the bodies.

A body is JSON: {"resultSets": [{"headers": [...], "rowSet": [[...], ...]}]}.
The first result set holds the data; a value's column is the header at its
position, and header order varies between responses. Parsing is a single
from_json into array<array<string>> (number tokens keep their text), then
each store column picks its value by header position. Everything stays in
JVM expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.schema import (
    PLAYER_ADVANCED_METRICS,
    PLAYER_BASE_METRICS,
    PLAYER_DATA_COLUMNS,
    PLAYER_STORE_COLUMNS,
    TAGS,
    TEAM_ADVANCED_METRICS,
    TEAM_BASE_METRICS,
    TEAM_DATA_COLUMNS,
    TEAM_STORE_COLUMNS,
    TEAM_STORE_SCHEMA,
    PLAYER_STORE_SCHEMA,
)

PULL_KEY = ["run_id", "entity"] + TAGS

_CORRUPT = "_corrupt_record"
_SET = "struct<headers: array<string>, rowSet: array<array<string>>>"
# A body is read as the only element of a list with a mark behind it: text after the body's own end breaks the list or hides the mark.
BODY_SCHEMA = f"body array<struct<resultSets: array<{_SET}>>>, mark int, {_CORRUPT} string"
# Valid JSON of another shape is read with ever more of it as plain text.
_SHAPELESS = f"body array<string>, mark int, {_CORRUPT} string"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "true"}

ENTITY_ID = {"players": "PLAYER_ID", "teams": "TEAM_ID"}
ENTITY_COLUMNS = {"players": PLAYER_DATA_COLUMNS, "teams": TEAM_DATA_COLUMNS}
ENTITY_SCHEMA = {"players": PLAYER_STORE_SCHEMA, "teams": TEAM_STORE_SCHEMA}


def _id_column(entity: Column) -> Column:
    return F.when(entity == "players", F.lit("PLAYER_ID")).when(entity == "teams", F.lit("TEAM_ID"))


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add `headers`, `rows` and `reason` to every response row.

    reason is the first that applies of 'error' (status not exactly 'ok'),
    'no_body', 'unparseable' (not JSON; NaN tokens are accepted),
    'no_result_set' (missing or empty resultSets, or a first set without
    headers or rowSet) and 'no_id' (headers lack the entity's id); null for a
    loadable response, including one with an empty rowSet. has_result_set is
    true for an 'ok' response that parses with a first result set (loadable,
    or lacking only the id header).
    """
    body = F.col("body")
    listed = F.concat(F.lit('{"body":['), body, F.lit('],"mark":1}'))
    strict = F.from_json(listed, BODY_SCHEMA, _JSON_OPTIONS)
    # Only a body that the strict reading rejects is read again: `one` is its text if it is JSON at all.
    loose = F.when(F.col("_strict").getField(_CORRUPT).isNotNull() | F.col("_strict").isNull(), F.from_json(listed, _SHAPELESS, _JSON_OPTIONS))
    one = F.when(F.col("_loose").getField(_CORRUPT).isNull() & (F.size(F.col("_loose.body")) == 1), F.get(F.col("_loose.body"), 0))
    sets = F.from_json(F.from_json(one, "resultSets string", _JSON_OPTIONS)["resultSets"], "array<string>", _JSON_OPTIONS)
    first_text = F.get(sets, 0)
    plain = F.from_json(first_text, "headers string, rowSet string", _JSON_OPTIONS)
    rescued = F.when(plain["headers"].startswith("[") & plain["rowSet"].startswith("["), F.from_json(first_text, _SET, _JSON_OPTIONS))
    is_loose = F.col("_loose").isNotNull()
    first = F.when(is_loose, rescued).otherwise(F.get(F.get(F.col("_strict.body"), 0).getField("resultSets"), 0))
    unparseable = F.when(is_loose, F.col("_loose").getField(_CORRUPT).isNotNull() | (F.size(F.col("_loose.body")) != 1) | F.col("_loose.mark").isNull()
                         ).otherwise((F.size(F.col("_strict.body")) != 1) | F.col("_strict.mark").isNull())
    headers, rows = F.col("_first.headers"), F.col("_first.rowSet")
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != "ok"), F.lit("error"))
        .when(body.isNull() | (body == ""), F.lit("no_body"))
        .when(F.col("_unparseable"), F.lit("unparseable"))
        .when(F.col("_first").isNull() | headers.isNull() | rows.isNull(), F.lit("no_result_set"))
        .when(~F.coalesce(F.array_contains(headers, _id_column(F.col("entity"))), F.lit(False)), F.lit("no_id"))
    )
    # Exploding a list of one keeps filters and later columns from repeating the parse.
    once = lambda df, value, name: df.select("*", F.explode(F.array(value)).alias(name))
    parsed = once(once(responses, F.when(F.col("status") == "ok", strict), "_strict"), F.when(F.col("status") == "ok", loose), "_loose")
    parsed = once(parsed, F.struct(first.alias("first"), F.coalesce(unparseable, F.lit(False)).alias("bad")), "_found")
    return parsed.withColumns({"_first": F.col("_found.first"), "_unparseable": F.col("_found.bad")}).select(
        *responses.columns,
        headers.alias("headers"),
        rows.alias("rows"),
        reason.alias("reason"),
    ).withColumn("has_result_set", F.col("reason").isNull() | (F.col("reason") == "no_id"))


def counting_responses(responses: DataFrame) -> DataFrame:
    """The response that counts for each pull: its 'ok' row of lowest
    attempt, smallest response_id on ties; one row per pull that has any
    'ok' row. Attempts per pull are few, so the window groups are small."""
    ok = responses.where(F.col("status") == "ok")
    w = Window.partitionBy(*PULL_KEY).orderBy(F.col("attempt").asc_nulls_last(), F.col("response_id").asc())
    return ok.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _typed_sql(value: str, dtype: T.DataType) -> str:
    """A raw JSON token's text as the store type; NaN becomes null."""
    nan_token = f"({value}) IN ('\"NaN\"', 'NaN')"
    if isinstance(dtype, T.LongType):
        return (f"CASE WHEN {nan_token} THEN CAST(NULL AS BIGINT) "
                f"ELSE coalesce(try_cast({value} AS BIGINT), try_cast(try_cast({value} AS DOUBLE) AS BIGINT)) END")
    if isinstance(dtype, T.DoubleType):
        return f"nanvl(try_cast({value} AS DOUBLE), CAST(NULL AS DOUBLE))"
    # The number NaN keeps quotes of its own; the text "NaN" is a text like any other.
    return f"nullif({value}, '\"NaN\"')"


def parse_rows(parsed: DataFrame, entity: str) -> DataFrame:
    """One typed row per rowSet element of loadable `entity` responses.

    `parsed` is the output of parse_bodies (or a subset of it). Output:
    response_id, run_id, row_no (1-based), the five tags from the response
    row, and the entity's store data columns by header name; unknown headers
    are dropped and absent ones give null.
    """
    columns = ENTITY_COLUMNS[entity]
    schema = ENTITY_SCHEMA[entity]
    loadable = parsed.where((F.col("entity") == entity) & F.col("reason").isNull())
    # Header positions are found once per response, before the rows fan out.
    positioned = loadable.selectExpr(
        "response_id", "run_id", *TAGS, "rows",
        *[f"CAST(array_position(headers, '{c}') AS INT) AS _p_{c}" for c in columns],
    )
    exploded = positioned.selectExpr("*", "posexplode(rows) AS (_pos, _row)")
    values = [f"{_typed_sql(f'get(_row, _p_{c} - 1)', schema[c].dataType)} AS {c}" for c in columns]
    return exploded.selectExpr("response_id", "run_id", "CAST(_pos + 1 AS INT) AS row_no", *TAGS, *values)


def ingest_responses(responses: DataFrame, entity: str) -> DataFrame:
    """Typed rows of every pull's counting response of one entity."""
    counting = counting_responses(responses.where(F.col("entity") == entity))
    return parse_rows(parse_bodies(counting), entity)


def expected_headers(entity: str, measure: str) -> list[str]:
    """Store data columns a response of this entity and measure should carry."""
    if entity == "players":
        base, adv, all_cols = PLAYER_BASE_METRICS, PLAYER_ADVANCED_METRICS, PLAYER_DATA_COLUMNS
    else:
        base, adv, all_cols = TEAM_BASE_METRICS, TEAM_ADVANCED_METRICS, TEAM_DATA_COLUMNS
    other = set(adv) - set(base) if measure == "Base" else set(base) - set(adv)
    return [c for c in all_cols if c not in other]


def header_drift(responses: DataFrame) -> DataFrame:
    """Per counting response with headers: expected store columns that are
    missing, headers that are no store column (both sorted, distinct), and
    whether the known headers arrive out of store order."""
    parsed = parse_bodies(counting_responses(responses))
    # Any counting response whose first result set carries headers, with or
    # without rows or the id column.
    usable = parsed.where(F.col("has_result_set") | ((F.col("reason") == "no_result_set") & F.col("headers").isNotNull()))

    def lit_array(values):
        return F.array(*[F.lit(v) for v in values])

    def per_entity(entity: str, store_columns: list[str], data_columns: list[str]) -> Column:
        known = lit_array(data_columns)
        store = lit_array(store_columns)
        expected = F.when(F.col("MEASURE") == "Base", lit_array(expected_headers(entity, "Base"))).when(
            F.col("MEASURE") == "Advanced", lit_array(expected_headers(entity, "Advanced"))
        ).otherwise(known)
        h = F.col("headers")
        missing = F.array_sort(F.array_distinct(F.filter(expected, lambda c: ~F.array_contains(h, c))))
        extra = F.array_sort(F.array_distinct(F.filter(h, lambda c: ~F.array_contains(store, c))))
        order = F.transform(F.filter(h, lambda c: F.array_contains(known, c)), lambda c: F.array_position(known, c))
        reordered = order != F.array_sort(order)
        return F.struct(missing.alias("missing"), extra.alias("extra"), reordered.alias("reordered"))

    drift = (
        F.when(F.col("entity") == "players", per_entity("players", PLAYER_STORE_COLUMNS, PLAYER_DATA_COLUMNS))
        .when(F.col("entity") == "teams", per_entity("teams", TEAM_STORE_COLUMNS, TEAM_DATA_COLUMNS))
    )
    return usable.where(F.col("entity").isin("players", "teams")).select(
        "response_id", "entity", "MEASURE", drift.alias("d")
    ).select("response_id", "entity", "MEASURE", "d.missing", "d.extra", "d.reordered")
