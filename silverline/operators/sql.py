"""User SQL over named inputs, and named functions it may call: scalar ones, aggregates and table functions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import udtf

from silverline.functions.fingerprints import fingerprint_total_udf, fingerprint_udf
from silverline.functions.md4 import md4_udf


class UnknownFunctionError(ValueError):
    """A job names a function that is not registered."""


# Scalar functions a job's SQL may call by name (case-insensitive).
FUNCTIONS = {
    "generate_nse_id": md4_udf,
}

# Aggregates a job's SQL may call by name (case-insensitive). Spark hands each a whole group, so
# SQL applies the first to the rows of one input split at a time and adds the results up with the second.
AGGREGATES = {
    "fingerprint": fingerprint_udf,
    "fingerprint_total": fingerprint_total_udf,
}


@udtf(returnType="CONTRAT_ID BIGINT, EVENT_FROM DATE, EVENT_TO DATE, CLAIM_ROWS BIGINT, TOTAL_AMOUNT DECIMAL(26, 5)")
class LossEvents:
    """Groups a contract's losses into events: the earliest loss opens one, which takes all losses of seven days.

    Called over a table of CONTRAT_ID, DATE_OF_LOSS, CLAIM_ROWS and
    TOTAL_AMOUNT with a row per contract and day, partitioned by the first
    and ordered by the second column. So a contract with very many claims still brings few rows.
    """

    DAYS = 7

    def __init__(self):
        self._event = None

    def eval(self, day: Row):
        if self._event and (day.DATE_OF_LOSS - self._event[1]).days < self.DAYS:
            contract, opened, _, rows, total = self._event
            amounts = [a for a in (total, day.TOTAL_AMOUNT) if a is not None]
            self._event = (contract, opened, day.DATE_OF_LOSS, rows + day.CLAIM_ROWS, sum(amounts) if amounts else None)
            return
        if self._event:
            yield self._event
        self._event = (day.CONTRAT_ID, day.DATE_OF_LOSS, day.DATE_OF_LOSS, day.CLAIM_ROWS, day.TOTAL_AMOUNT)

    def terminate(self):
        if self._event:
            yield self._event


# Table functions a job's SQL may call by name (case-insensitive).
TABLE_FUNCTIONS = {
    "loss_events": LossEvents,
}


def register_functions(spark: SparkSession, names: list[str]) -> None:
    """Register the named functions with the session; an unknown name fails before any work.

    Scalar functions are registered as non-deterministic: user SQL often filters on a
    function's result (``WHERE NSE_ID IS NOT NULL``), and Catalyst would
    otherwise copy that filter below the join and evaluate the Python
    function twice. Non-deterministic calls are evaluated once per row.
    """
    unknown = unknown_functions(names)
    if unknown:
        raise UnknownFunctionError(f"unknown function(s) {unknown}; known: {sorted(FUNCTIONS | AGGREGATES | TABLE_FUNCTIONS)}")
    for name in {n.lower() for n in names}:
        if name in TABLE_FUNCTIONS:
            spark.udtf.register(name, TABLE_FUNCTIONS[name])
        elif name in AGGREGATES:
            spark.udf.register(name, AGGREGATES[name])
        else:
            spark.udf.register(name, FUNCTIONS[name].asNondeterministic())


def unknown_functions(names: Iterable[str]) -> list[str]:
    """Those of ``names`` that are no function a job's SQL may call."""
    return [n for n in names if n.lower() not in FUNCTIONS | AGGREGATES | TABLE_FUNCTIONS]


def isolated_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings that shares no views or functions with ``spark``."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def _temp_view(spark: SparkSession, name: str) -> DataFrame | None:
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary:
        return spark.table(name)
    return None


def sql_over_views(spark: SparkSession, inputs: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Expose each input under its name and evaluate ``query`` over them (lazily).

    The names are bound when the query is analysed; afterwards they mean in
    the session what they meant before.
    """
    before = {name: _temp_view(spark, name) for name in inputs}
    try:
        for name, df in inputs.items():
            df.createOrReplaceTempView(name)
        return spark.sql(query)
    finally:
        for name, view in before.items():
            spark.catalog.dropTempView(name)
            if view is not None:
                view.createOrReplaceTempView(name)
