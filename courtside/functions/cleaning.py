"""Value cleaning shared by every read of the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def nans_to_nulls(df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Turn NaN into null in every double column; other columns pass as they
    are. `schema` (the frame's own) saves a round trip when known."""
    fields = (schema or df.schema).fields
    return df.selectExpr(*[
        f"nanvl(`{f.name}`, CAST(NULL AS DOUBLE)) AS `{f.name}`" if isinstance(f.dataType, T.DoubleType)
        else f"`{f.name}`" for f in fields
    ])
