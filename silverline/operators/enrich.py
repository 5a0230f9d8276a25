"""Enrichment: key digests and per-key lookups, computed once per needed key.

Digests and lookups are the costly step of a load, so these operators make
sure each is computed only where it is needed:

* ``add_key_digest`` -- the MD4 surrogate id of a column, on the executors;
* ``digest_missing_ids`` -- grow a stored digest table by the ids it lacks;
* ``enrich_by_lookup`` -- call a per-key resolver once per distinct key,
  catching every failure as NULL plus an error note, and join back.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from silverline.functions.md4 import md4_hex
from silverline.operators.merge import append_counted, open_or_create


def add_key_digest(df: DataFrame, column: str, out: str = "NSE_ID", algorithm: str = "md4") -> DataFrame:
    """Add ``out``: the lower-case hex digest of ``column``'s UTF-8 bytes (NULL for NULL).

    ``md4`` runs as a vectorised Arrow UDF; ``md5``, ``sha1`` and ``sha256``
    use Spark's built-in functions.
    """
    c = F.col(column)
    if algorithm == "md4":
        expr = md4_hex(c)
    elif algorithm == "md5":
        expr = F.md5(c)
    elif algorithm == "sha1":
        expr = F.sha1(c)
    elif algorithm == "sha256":
        expr = F.sha2(c, 256)
    else:
        raise ValueError(f"unknown digest algorithm {algorithm!r}")
    return df.withColumn(out, expr)


def digest_missing_ids(
    spark: SparkSession,
    ids: DataFrame,
    digest_table: str,
    column: str = "CLAIM_ID",
    out: str = "NSE_ID",
) -> int:
    """Append to the digest table at ``digest_table`` the digests of the ids it lacks.

    ``ids`` is any DataFrame with ``column``; its distinct non-NULL values
    that the table does not hold are digested and appended. Returns how
    many were added.
    """
    schema = StructType([StructField(column, StringType(), True), StructField(out, StringType(), True)])
    table = open_or_create(spark, digest_table, schema)
    wanted = ids.select(column).where(F.col(column).isNotNull()).distinct()
    missing = wanted.join(table.select(column), column, "left_anti")
    return append_counted(add_key_digest(missing, column, out), digest_table, "digest_missing_ids")


# Output columns of a lookup: the value, and why it is missing when the lookup failed.
LOOKUP_ERROR = "LOOKUP_ERROR"


def enrich_by_lookup(
    df: DataFrame,
    key: str,
    resolver: Callable[[str], str | None] | None,
    out: str,
    max_parallel_calls: int | None = None,
    batch_resolver: Callable[[list[str]], list[str | None]] | None = None,
) -> DataFrame:
    """Add ``out`` = the lookup of ``key`` and ``LOOKUP_ERROR``, looking up each distinct key once.

    NULL keys are never looked up and give NULL with no error. A lookup that
    raises gives NULL and the exception text in LOOKUP_ERROR; it is never
    retried here, so a row is never dropped for a failed lookup. Distinct
    keys are resolved in parallel, one Arrow batch at a time
    (``mapInPandas``), then joined back on the key. ``batch_resolver``, when
    given, answers a whole batch of keys in one call (a service's bulk
    endpoint); if it raises, the batch falls back to ``resolver`` key by key,
    or fails as a whole when there is none. ``max_parallel_calls`` caps how
    many tasks call the service at once. Spark may re-run a task, so the
    lookups must be idempotent.
    """
    if resolver is None and batch_resolver is None:
        raise ValueError("give a resolver, a batch resolver, or both")
    keys = df.select(F.col(key).alias("_KEY")).where(F.col("_KEY").isNotNull()).distinct()
    if max_parallel_calls:
        keys = keys.coalesce(max_parallel_calls)
    schema = StructType(
        [
            StructField("_KEY", df.schema[key].dataType, True),
            StructField(out, StringType(), True),
            StructField(LOOKUP_ERROR, StringType(), True),
        ]
    )

    def one_by_one(batch_keys):
        values, errors = [], []
        for k in batch_keys:
            try:
                v = resolver(k)
                values.append(None if v is None else str(v))
                errors.append(None)
            except Exception as exc:  # every failure becomes NULL plus a note
                values.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        return values, errors

    def resolve(batches):
        for pdf in batches:
            batch_keys = list(pdf["_KEY"])
            values = errors = None
            if batch_resolver is not None:
                try:
                    got = list(batch_resolver(batch_keys))
                    if len(got) != len(batch_keys):
                        raise ValueError(f"batch lookup answered {len(got)} of {len(batch_keys)} keys")
                    values = [None if v is None else str(v) for v in got]
                    errors = [None] * len(batch_keys)
                except Exception as exc:  # fall back to single lookups, or fail the batch
                    if resolver is None:
                        values = [None] * len(batch_keys)
                        errors = [f"{type(exc).__name__}: {exc}"] * len(batch_keys)
            if values is None:
                values, errors = one_by_one(batch_keys)
            yield pd.DataFrame({"_KEY": pdf["_KEY"], out: values, LOOKUP_ERROR: errors})

    resolved = keys.mapInPandas(resolve, schema)
    # rows without a key would all meet in one task of the join
    found = df.where(F.col(key).isNotNull()).join(resolved, F.col(key) == F.col("_KEY"), "left").drop("_KEY")
    nothing = [F.lit(None).cast("string").alias(c) for c in (out, LOOKUP_ERROR)]
    return found.union(df.where(F.col(key).isNull()).select("*", *nothing))
