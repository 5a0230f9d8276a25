"""Conform a result to a target schema by name, with casts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the target's columns from ``df`` in the target's order, cast to its types.

    Names match case-insensitively; a target column missing from ``df`` is an
    error and extra columns of ``df`` are dropped. Casts follow the session's
    rules, so with ANSI mode a value that does not fit fails the query rather
    than turning into NULL.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"result lacks target columns {missing}; it has {df.columns}")
    return df.select(
        *[F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    )
