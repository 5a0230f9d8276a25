import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from silverline import paths
from silverline.operators.merge import read_target
from silverline.operators.positions import positions_by_batch
from silverline.plans import gold as gold_plans
from silverline.plans.gold import contract_positions, load_with_positions
from silverline.plans.loads import seed_target
from silverline.plans.transaction_jobs import positions_of_loaded_contracts
from silverline.schemas import TRANSACTIONS_SCHEMA
from tests.conftest import data_dir
from tests.oracle import _norm
from tests.test_loads import D, START, claim, frames


def afresh(transactions):
    """Positions worked out row by row."""
    found = {}
    for t in transactions:
        found.setdefault(t[:2], []).append(t)

    def least(values, f):
        return f((v for v in values if v is not None), default=None)

    return Counter(
        (*key, len(rows), len({r[9] for r in rows} - {None}), sum(v for r in rows if (v := r[5]) is not None) if any(r[5] is not None for r in rows) else None,
         least([r[6] for r in rows], min), least([r[6] for r in rows], max), least([r[8] for r in rows], max))
        for key, rows in found.items()
    )


def both(spark, target, gold):
    """The gold table, and what it should be."""
    return Counter(map(tuple, contract_positions(spark, gold).collect())), afresh(map(tuple, read_target(spark, target).collect()))


def start(spark, scratch):
    # rows without a system, contract, amount or digest, and repeated ones
    odd = [(None, 3, 8, "Private", "UNKNOWN", None, None, None, None, None)] * 2 + [("West", None, 9, "Private", "UNKNOWN", Decimal("-2.50000"), dt.date(2020, 1, 1), None, None, "y")]
    seed_target(spark, spark.createDataFrame(START * 2 + odd, TRANSACTIONS_SCHEMA), f"{scratch}/target")
    return f"{scratch}/target", f"{scratch}/gold"


def test_positions_are_current_after_every_delivery(spark, scratch):
    claims, contracts = frames(spark)
    target, gold = start(spark, scratch)
    for deliveries in (0, 1, 1, 2, 3):
        load_with_positions(spark, claims, contracts, target, gold, max_deliveries=deliveries)
        got, expected = both(spark, target, gold)
        assert got == expected
    assert sum(r[2] for r in got.elements()) == read_target(spark, target).count()


def test_only_contracts_with_new_transactions_are_worked_out_again(spark, scratch):
    claims, contracts = frames(spark)
    target, gold = start(spark, scratch)
    load_with_positions(spark, claims, contracts, target, gold, max_deliveries=3)
    before = read_target(spark, gold).count()
    load_with_positions(spark, claims, contracts, target, gold)  # only the claim on contract 2 is new
    assert read_target(spark, gold).count() == before + 1


def test_a_new_table_is_summed_up_together_with_the_first_load(spark, scratch, monkeypatch):
    claims, contracts = frames(spark)
    target, gold = start(spark, scratch)
    sums = []
    monkeypatch.setattr(gold_plans, "positions_by_batch", lambda *a: sums.append(a) or positions_by_batch(*a))
    load_with_positions(spark, claims, contracts, target, gold)
    got, expected = both(spark, target, gold)
    assert got == expected and len(sums) == 1


@pytest.mark.parametrize("deliveries", [0, 1, None])
def test_an_empty_target_gets_a_gold_table_too(spark, scratch, deliveries):
    claims, contracts = frames(spark, extra=[claim("CL_x", 2, D[1])])  # the second delivery fails
    target, gold = f"{scratch}/target", f"{scratch}/gold"
    for some in (claims.where(F.col("DELIVERY_DATE") == D[1]), claims):
        load_with_positions(spark, some, contracts, target, gold, max_deliveries=deliveries)
        got, expected = both(spark, target, gold)
        assert got == expected


@pytest.mark.parametrize("stop_at", [1, 2, 3, 4])
def test_a_stopped_load_is_completed_by_the_next(spark, scratch, monkeypatch, stop_at):
    claims, contracts = frames(spark)
    target, gold = start(spark, scratch)
    load_with_positions(spark, claims, contracts, target, gold, max_deliveries=1)
    move, moved = paths.move, []

    def stopping(session, source, destination):
        moved.append(source)
        if len(moved) == stop_at:
            raise RuntimeError("simulated crash")
        move(session, source, destination)

    with monkeypatch.context() as m:
        m.setattr(paths, "move", stopping)
        with pytest.raises(RuntimeError):
            load_with_positions(spark, claims, contracts, target, gold)
    load_with_positions(spark, claims, contracts, target, gold, max_deliveries=0)
    got, expected = both(spark, target, gold)
    assert got == expected
    load_with_positions(spark, claims, contracts, target, gold)
    got, expected = both(spark, target, gold)
    assert got == expected and max(r[7] for r in got if r[7]) == dt.datetime.combine(D[-1] + dt.timedelta(days=1), dt.time())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_positions_of_the_shared_tables_equal_a_fresh_calculation(spark, scratch, tables):
    got = positions_of_loaded_contracts(spark, data_dir(tables), f"{scratch}/target")
    expected = afresh(map(tuple, read_target(spark, f"{scratch}/target").collect()))
    assert Counter(tuple(map(_norm, r)) for r in got.collect()) == Counter(tuple(map(_norm, r)) for r in expected)
    assert got.agg(F.sum("TRANSACTIONS")).first()[0] == read_target(spark, f"{scratch}/target").count()


def test_transactions_move_once_to_be_summed_up_per_claim(spark, capsys):
    rows = spark.createDataFrame([], TRANSACTIONS_SCHEMA).withColumn("NO", F.lit(1))
    positions_by_batch(rows.union(rows), "NO").explain()
    moves = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line and "NSE_ID" in line]
    assert len(moves) <= 1
