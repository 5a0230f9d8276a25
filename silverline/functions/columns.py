"""Column expressions of the transactions job.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix stripped from contract system names, and the name used when none is given.
SYSTEM_PREFIX = "Contract_SR_"
DEFAULT_SYSTEM = "Europe 3"

# Claim type codes and their transaction types.
CLAIM_TYPES = {"1": "Private", "2": "Corporate"}
UNKNOWN_TYPE = "Unknown"

# Claim id prefixes and their transaction directions.
DIRECTIONS = {"CL": "COINSURANCE", "RX": "REINSURANCE"}
UNKNOWN_DIRECTION = "UNKNOWN"

# Start of the error raised for a claim whose number token is unusable.
MALFORMED_CLAIM_ID = "malformed claim id"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contract_system(source_system: Column | str) -> Column:
    """Contract system name: every exact ``Contract_SR_`` removed; NULL becomes ``Europe 3``.

    The match is case-sensitive and not anchored; an empty name stays empty.
    """
    return F.coalesce(F.replace(_col(source_system), F.lit(SYSTEM_PREFIX), F.lit("")), F.lit(DEFAULT_SYSTEM))


def claim_id_token(claim_id: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) ``_``-separated token of a claim id, NULL when missing."""
    return F.get(F.split(_col(claim_id), "_"), index)


def claim_number_or_null(claim_id: Column | str) -> Column:
    """Second token of the claim id as INT, NULL when missing or not a valid INT.

    ``CL_007`` gives 7; tokens after the second are ignored.
    """
    return claim_id_token(claim_id, 1).try_cast("int")


def has_claim_number(number: Column | str, claim_id: Column | str, contract_system: Column | str) -> Column:
    """A filter that passes claims with a parsed number and fails the query on any other.

    As a filter it holds whatever columns a reader uses. Its message names the
    contract system, so Spark cannot move it below the join, where it would
    meet claims without a contract. ``raise_error`` fails with or without ANSI mode.
    """
    message = F.concat(
        F.lit(f"{MALFORMED_CLAIM_ID}, no INT number token: "), _col(claim_id), F.lit(", contract system "), F.coalesce(_col(contract_system), F.lit("none"))
    )
    return F.when(_col(number).isNotNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))


def transaction_type(claim_type: Column | str) -> Column:
    """Claim type code -> ``Private`` / ``Corporate``, anything else or NULL -> ``Unknown``."""
    c = _col(claim_type)
    expr = None
    for code, name in CLAIM_TYPES.items():
        expr = F.when(c == code, name) if expr is None else expr.when(c == code, name)
    return expr.otherwise(UNKNOWN_TYPE)


def transaction_direction(claim_id: Column | str) -> Column:
    """First claim-id token ``CL`` -> COINSURANCE, ``RX`` -> REINSURANCE, else UNKNOWN (case-sensitive)."""
    prefix = claim_id_token(claim_id, 0)
    expr = None
    for code, name in DIRECTIONS.items():
        expr = F.when(prefix == code, name) if expr is None else expr.when(prefix == code, name)
    return expr.otherwise(UNKNOWN_DIRECTION)


def to_second(ts: Column | str) -> Column:
    """Timestamp truncated to whole seconds."""
    return F.date_trunc("second", _col(ts))


def day_start_utc(date: Column | str, days_after: int = 0) -> Column:
    """Midnight UTC of ``date`` plus ``days_after`` days, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(F.date_add(_col(date), days_after)).cast("bigint") * 86400)
