"""Loading a run into the store, as DataFrame transformations.

The batch of a run is the typed rows of its pulls' counting responses. These
functions say what the store holds after a load; the sinks module performs
the same change on disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.seasons import season_label
from courtside.operators.versions import latest_versions
from courtside.schema import PLAYER_STORE_COLUMNS, PLAYER_STORE_SCHEMA, TAGS
from courtside.sinks.store import align
from courtside.sources.responses import counting_responses, parse_bodies, parse_rows
from courtside.functions.cleaning import nans_to_nulls


def run_batch(responses: DataFrame, run_id, entity: str) -> DataFrame:
    """Typed rows (with response_id and row_no) of one run's counting responses."""
    mine = responses.where((F.col("run_id") == run_id) & (F.col("entity") == entity))
    return parse_rows(parse_bodies(counting_responses(mine)), entity)


def loaded_partitions(responses: DataFrame, run_id, entity: str) -> DataFrame:
    """The five tags of the run's pulls whose counting response is loadable,
    also when it holds no rows: the partitions a load replaces."""
    mine = responses.where((F.col("run_id") == run_id) & (F.col("entity") == entity))
    return parse_bodies(counting_responses(mine)).where(F.col("has_result_set")).select(*TAGS).distinct()


def drop_refresh_scope(store: DataFrame, seasons: Sequence[str], league_id: str) -> DataFrame:
    """Every stored row except those of the listed seasons in one league
    code; rows with a null season or league are kept."""
    if not seasons:
        return store
    in_scope = F.col("SEASON").isin(*seasons) & (F.col("LEAGUE_ID") == F.lit(league_id))
    return store.where(~F.coalesce(in_scope, F.lit(False)))


def append_batch(store: DataFrame, batch: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """The stored rows followed by the batch, matched by column name; the
    batch gets LOADED_AT = `loaded_at` (default: now). Nothing is merged."""
    return store.select(*PLAYER_STORE_COLUMNS).unionByName(align(batch, PLAYER_STORE_SCHEMA, loaded_at))


def requested_seasons(start_year: int, end_year: int) -> list[str]:
    """Labels of start_year..end_year inclusive; empty when reversed."""
    return [f"{y}-{(y + 1) % 100:02d}" for y in range(start_year, end_year + 1)]


def replace_requested_seasons(store: DataFrame, batch: DataFrame, seasons: Sequence[str], league_id: str,
                              loaded_at: Column | None = None) -> DataFrame:
    """Delete-then-insert refresh: drop every row of the requested seasons in
    the league (any season type, per mode or measure), then append the batch.
    A pull that failed loses its old rows."""
    return append_batch(drop_refresh_scope(store, seasons, league_id), batch, loaded_at)


def replace_pulls(store: DataFrame, batch: DataFrame, replaced: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Replace exactly the replaced partitions (five tags) with the batch and
    keep every other row. Loading the same batch twice gives the same rows.

    `replaced` holds one row per pull of one run, a bounded table that is
    broadcast into the anti-join.
    """
    kept = store.join(F.broadcast(replaced.select(*TAGS).distinct()), TAGS, "left_anti")
    return append_batch(kept, batch, loaded_at)


def reload_changes(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Per key (five tags and PLAYER_ID) within the partitions of the batch:
    'new', 'removed', 'changed' (a stored column differs, nulls equal) or
    'unchanged', comparing the latest stored version with the batch's last
    row of the key."""
    key = TAGS + ["PLAYER_ID"]
    data_cols = [c for c in PLAYER_STORE_COLUMNS if c not in key and c != "LOADED_AT"]
    current = nans_to_nulls(latest_versions(store, key))
    ranked = batch.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in data_cols]), F.struct("response_id", "row_no")).alias("_b"))
    incoming = ranked.select(*key, *[F.col(f"_b.{c}").alias(c) for c in data_cols])
    partitions = batch.select(*TAGS).distinct()
    scoped = current.join(F.broadcast(partitions), TAGS, "left_semi")
    old = scoped.select(*key, F.struct(*[F.col(c) for c in data_cols]).alias("_old"))
    new = incoming.select(*key, F.struct(*[F.col(c) for c in data_cols]).alias("_new"))
    both = old.join(new, key, "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("new"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(F.col("_old").eqNullSafe(F.col("_new")), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return both.select(*key, change.alias("change"))


def season_list(start_year: Column, end_year: Column) -> Column:
    """Labels of an inclusive year range as an array; empty when reversed."""
    return F.when(end_year >= start_year, F.transform(F.sequence(start_year, end_year), season_label)).otherwise(
        F.array().cast("array<string>"))
