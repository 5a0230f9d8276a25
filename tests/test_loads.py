import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from silverline import paths
from silverline.functions.columns import day_start_utc
from silverline.operators.transactions import claims_to_transactions, keyed_pairs, pair_claims_with_contracts
from silverline.operators.merge import read_target
from silverline.plans import loads
from silverline.plans.loads import (
    committed_values,
    failed_batches,
    incremental_load,
    latest_rows,
    load_batches,
    replacing_load,
    seed_target,
    withdraw_delivery,
)
from silverline.schemas import CLAIMS_SCHEMA, CONTRACTS_SCHEMA, TRANSACTION_KEYS, TRANSACTIONS_SCHEMA

D = [dt.date(2021, 1, 31), dt.date(2021, 2, 28), dt.date(2021, 3, 31), dt.date(2021, 4, 30)]
T0 = dt.datetime(2021, 1, 5, 10, 0)


def claim(cid, contract, delivery, amount="1.00", ctype="1"):
    return ("S", cid, None, contract, ctype, dt.date(2021, 1, 2), Decimal(amount), T0, delivery)


CONTRACTS = [
    ("Contract_SR_North", 1, "Direct", None, None, None),
    (None, 1, "Direct", None, None, None),
    ("Contract_SR_East", 2, "Direct", None, None, None),
    ("West", 3, "Direct", None, None, None),
]

# Made-up deliveries: repeats, corrections, CL/RX twins, a key already in the target,
# rows without id or contract, and a claim on an unknown contract.
CLAIMS = [
    claim("CL_1", 1, D[0]),
    claim("CL_1", 1, D[0]),
    claim("CL_2", 2, D[0]),
    claim(None, 2, D[0]),
    claim("CL_9", None, D[0]),
    claim("CL_1", 1, D[1], amount="5.00"),
    claim("RX_2", 2, D[1]),
    claim("CL_3", 3, D[1]),
    claim("RX_3", 3, D[2]),
    claim("CL_4", 3, D[2]),
    claim("CL_4", 3, D[2], ctype="2"),
    claim("CL_77", 99, D[2]),
    claim("CL_5", 2, D[3]),
    claim("CL_7", 3, D[3]),
]

START = [("West", 3, 7, "Private", "COINSURANCE", Decimal("9.00000"), None, None, dt.datetime(2020, 1, 1), "x")]


def frames(spark, extra=()):
    return (
        spark.createDataFrame(CLAIMS + list(extra), CLAIMS_SCHEMA),
        spark.createDataFrame(CONTRACTS, CONTRACTS_SCHEMA),
    )


def brute_force(spark, claims, contracts, start):
    """Merge each delivery on its own, in order, against the target as it stands."""
    target = Counter(tuple(r) for r in start)
    for d in sorted({r.DELIVERY_DATE for r in claims.collect()}):
        ts = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        batch = claims_to_transactions(claims.where(F.col("DELIVERY_DATE") == d), contracts, ts.replace(tzinfo=dt.timezone.utc))
        keys = {r[:3] for r in target}
        for r in batch.collect():
            if None in tuple(r)[:3] or tuple(r)[:3] not in keys:
                target[tuple(r)] += 1
    return target


def fresh_target(spark, scratch):
    path = f"{scratch}/target"
    seed_target(spark, spark.createDataFrame(START, TRANSACTIONS_SCHEMA), path)
    return path


def rows(spark, path):
    return Counter(tuple(r) for r in read_target(spark, path).collect())


def test_delivery_by_delivery_equals_brute_force(spark, scratch):
    claims, contracts = frames(spark)
    path = fresh_target(spark, scratch)
    report = incremental_load(spark, claims, contracts, path)
    assert rows(spark, path) == brute_force(spark, claims, contracts, START)
    assert [b.status for b in report.batches] == ["loaded"] * 4
    assert committed_values(spark, path, "load") == [d.isoformat() for d in D]


def test_replay_inserts_nothing(spark, scratch):
    claims, contracts = frames(spark)
    path = fresh_target(spark, scratch)
    incremental_load(spark, claims, contracts, path)
    first = rows(spark, path)
    report = incremental_load(spark, claims, contracts, path, run="replay", timestamp_offset_days=2)
    assert report.rows_inserted == 0
    assert rows(spark, path) == first


def test_restart_after_a_stop_equals_an_uninterrupted_load(spark, scratch):
    claims, contracts = frames(spark)
    path = fresh_target(spark, scratch)
    incremental_load(spark, claims, contracts, path, max_deliveries=2)
    assert committed_values(spark, path, "load") == [d.isoformat() for d in D[:2]]
    report = incremental_load(spark, claims, contracts, path)
    assert report.skipped_committed == 2
    assert rows(spark, path) == brute_force(spark, claims, contracts, START)


def test_restart_after_a_crash_between_write_and_commit(spark, scratch):
    claims, contracts = frames(spark)
    path = fresh_target(spark, scratch)

    def crash(batch):
        if batch == D[2]:
            raise RuntimeError("simulated crash")

    with pytest.raises(RuntimeError):
        incremental_load(spark, claims, contracts, path, before_publish=crash)
    earlier = claims.where(F.col("DELIVERY_DATE") < D[2])
    assert rows(spark, path) == brute_force(spark, earlier, contracts, START)
    incremental_load(spark, claims, contracts, path)
    assert rows(spark, path) == brute_force(spark, claims, contracts, START)


@pytest.mark.parametrize("after_the_move", [False, True])
def test_a_stop_while_publishing_shows_all_or_none_of_a_deliverys_files(spark, scratch, monkeypatch, after_the_move):
    from silverline import paths
    from silverline.plans import loads

    claims, contracts = frames(spark)
    path = fresh_target(spark, scratch)
    monkeypatch.setattr(loads, "ROWS_PER_FILE", 1)
    move, moved = paths.move, []

    def stop_at_second_move(session, source, destination):
        moved.append(source)
        if len(moved) < 2 or after_the_move:
            move(session, source, destination)
        if len(moved) == 2:
            raise RuntimeError("simulated crash")

    with monkeypatch.context() as m:
        m.setattr(paths, "move", stop_at_second_move)
        with pytest.raises(RuntimeError):
            incremental_load(spark, claims, contracts, path)
    assert len(paths.list_names(spark, f"{path}/{paths.list_names(spark, path)[1]}")) > 1
    visible = claims.where(F.col("DELIVERY_DATE") <= D[int(after_the_move)])
    assert rows(spark, path) == brute_force(spark, visible, contracts, START)
    assert committed_values(spark, path, "load") == [D[0].isoformat()]
    incremental_load(spark, claims, contracts, path)
    assert rows(spark, path) == brute_force(spark, claims, contracts, START)


def test_a_delivery_with_nothing_new_writes_no_file(spark, scratch):
    from pathlib import Path

    claims, contracts = frames(spark)
    path = fresh_target(spark, scratch)
    incremental_load(spark, claims, contracts, path)
    files = sorted(Path(path).rglob("*.parquet"))
    one = claims.where(F.col("DELIVERY_DATE") == D[0])
    report = incremental_load(spark, one, contracts, path, run="again")
    assert [b.status for b in report.batches] == ["nothing_new"]
    assert sorted(Path(path).rglob("*.parquet")) == files


def replaced(spark, claims, contracts, start):
    """Each delivery's rows put in place of all rows with their digests, one delivery after the other."""
    target = Counter(tuple(r) for r in start)
    for d in sorted({r.DELIVERY_DATE for r in claims.collect()}):
        ts = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        batch = claims_to_transactions(claims.where(F.col("DELIVERY_DATE") == d), contracts, ts).collect()
        digests = {r.NSE_ID for r in batch}
        target = Counter({r: n for r, n in target.items() if r[-1] not in digests}) + Counter(map(tuple, batch))
    return target


def test_a_redelivered_claim_replaces_its_earlier_rows(spark, scratch):
    # CL_2 moves to another contract, CL_3 comes back without one, CL_4 is corrected
    extra = [claim("CL_2", 3, D[2], amount="8.00"), claim("CL_3", 99, D[3]), claim("CL_4", 3, D[3], amount="3.00")]
    claims, contracts = frames(spark, extra)
    path = fresh_target(spark, scratch)
    seeds = spark.read.parquet(path).inputFiles()
    replacing_load(spark, claims, contracts, path, max_deliveries=2)
    early = claims.where(F.col("DELIVERY_DATE") <= D[1])
    assert Counter(map(tuple, latest_rows(spark, path).collect())) == replaced(spark, early, contracts, START)
    replacing_load(spark, claims, contracts, path)
    expected = replaced(spark, claims, contracts, START)
    assert Counter(map(tuple, latest_rows(spark, path).collect())) == expected
    files = set(read_target(spark, path).inputFiles())
    replacing_load(spark, claims.where(F.col("DELIVERY_DATE") == D[3]), contracts, path, run="again")
    assert Counter(map(tuple, latest_rows(spark, path).collect())) == expected
    assert set(seeds) <= files < set(read_target(spark, path).inputFiles())


def test_deliveries_are_found_without_pairing_their_claims(spark, scratch, monkeypatch):
    claims, contracts = frames(spark, extra=[claim("CL_8", 1, None)])
    path = fresh_target(spark, scratch)
    monkeypatch.setattr(loads, "batch_values", lambda *a: pytest.fail("claims are paired only to list deliveries"))
    assert [b.batch for b in replacing_load(spark, claims, contracts, path).batches] == D


@pytest.mark.parametrize("load", [incremental_load, replacing_load])
def test_a_delivery_without_known_contracts_is_loaded_once_they_are_there(spark, scratch, load):
    late = dt.date(2021, 5, 31)
    claims, contracts = frames(spark, extra=[claim("CL_8", 99, late)])
    path = fresh_target(spark, scratch)
    assert [b.batch for b in load(spark, claims, contracts, path).batches] == D
    more = spark.createDataFrame([*CONTRACTS, ("South", 99, "Direct", None, None, None)], CONTRACTS_SCHEMA)
    report = load(spark, claims, more, path)
    assert [(b.batch, b.rows_inserted) for b in report.batches] == [(late, 1)] and report.skipped_committed == 4


def test_a_failing_delivery_replaces_nothing(spark, scratch):
    claims, contracts = frames(spark, extra=[claim("CL_x", 2, D[2])])
    path = fresh_target(spark, scratch)
    replacing_load(spark, claims, contracts, path)
    good = claims.where(F.col("DELIVERY_DATE") < D[2])
    assert Counter(map(tuple, latest_rows(spark, path).collect())) == replaced(spark, good, contracts, START)


def test_withdrawn_deliveries_are_as_if_never_loaded(spark, scratch):
    claims, contracts = frames(spark)
    path = fresh_target(spark, scratch)
    incremental_load(spark, claims, contracts, path)
    before = rows(spark, path)
    withdraw_delivery(spark, claims, contracts, path, dt.date(2019, 1, 1))
    assert rows(spark, path) == before
    gone = []
    for day in (D[1], D[1], D[0], D[3], D[2]):
        withdraw_delivery(spark, claims, contracts, path, day)
        gone.append(day)
        assert rows(spark, path) == brute_force(spark, claims.where(~F.col("DELIVERY_DATE").isin(gone)), contracts, START)
    assert rows(spark, path) == Counter(START)


def test_a_withdrawal_merges_only_claims_whose_key_it_freed(spark, scratch):
    # CL_1 and RX_2 came again a delivery later; CL_02 names the number of CL_2 on its contract
    claims, contracts = frames(spark, extra=[claim("CL_02", 2, D[3]), claim("CL_1", 3, D[3]), claim("CL_x", 99, D[3])])
    path = fresh_target(spark, scratch)
    incremental_load(spark, claims, contracts, path)
    report = withdraw_delivery(spark, claims, contracts, path, D[0])
    assert [(b.batch, b.rows_inserted) for b in report.batches] == [(D[1], 3), (D[3], 0)]
    assert rows(spark, path) == brute_force(spark, claims.where(F.col("DELIVERY_DATE") != D[0]), contracts, START)


def test_orc_target_holds_the_same_rows(spark, scratch):
    claims, contracts = frames(spark)
    path = f"{scratch}/orc"
    seed_target(spark, spark.createDataFrame(START, TRANSACTIONS_SCHEMA), path, "orc")
    incremental_load(spark, claims, contracts, path, table_format="orc")
    assert Counter(tuple(r) for r in read_target(spark, path, "orc").collect()) == brute_force(spark, claims, contracts, START)


def test_a_failing_delivery_stops_the_load_and_keeps_earlier_ones(spark, scratch):
    claims, contracts = frames(spark, extra=[claim("CL_x", 2, D[2])])
    path = fresh_target(spark, scratch)
    report = incremental_load(spark, claims, contracts, path)
    assert [b.status for b in report.batches] == ["loaded", "loaded", "failed"]
    good, _ = frames(spark)
    expected = brute_force(spark, good.where(F.col("DELIVERY_DATE") < D[2]), contracts, START)
    assert rows(spark, path) == expected


def test_skipping_failed_batches_lets_later_ones_go_on(spark, scratch):
    claims, contracts = frames(spark, extra=[claim("CL_", 2, D[1])])
    path = fresh_target(spark, scratch)
    paired = keyed_pairs(pair_claims_with_contracts(claims, contracts, keep=("DELIVERY_DATE",)))
    report = load_batches(
        spark,
        paired,
        path,
        "DELIVERY_DATE",
        run="files",
        system_timestamp=day_start_utc("DELIVERY_DATE", 1),
        on_failure="skip",
        batches=D + [dt.date(2021, 5, 31)],
    )
    assert [b.status for b in report.batches] == ["loaded", "failed", "loaded", "loaded", "empty"]
    assert [f["status"] for f in failed_batches(spark, path, "files")] == ["failed", "empty"]
    good, _ = frames(spark)
    expected = brute_force(spark, good.where(F.col("DELIVERY_DATE") != D[1]), contracts, START)
    assert rows(spark, path) == expected


def test_keys_are_the_merge_keys():
    assert TRANSACTION_KEYS == ["CONTRACT_SOURCE_SYSTEM", "CONTRACT_SOURCE_SYSTEM_ID", "SOURCE_SYSTEM_ID"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_delivery_load_on_the_shared_tables_equals_a_sequential_merge(spark, sf):
    import pyarrow as pa

    from silverline.functions.md4 import md4_hex_array
    from silverline.operators.transactions import TRANSACTIONS_WITHOUT_DIGEST_SQL
    from silverline.plans.transaction_jobs import load_deliveries_into_silver
    from tests.conftest import data_dir
    from tests.oracle import _norm, duck

    d = data_dir(sf)
    con = duck(d)
    sql = TRANSACTIONS_WITHOUT_DIGEST_SQL.replace("c.CLAIM_ID AS CLAIM_ID", "c.CLAIM_ID AS CLAIM_ID, c.DELIVERY_DATE AS D")
    batch = con.execute(sql).fetchall()
    digests = md4_hex_array(pa.array([r[8] for r in batch], type=pa.string())).to_pylist()
    target = Counter(tuple(_norm(v) for v in r) for r in con.execute("SELECT * FROM silver_transactions").fetchall())
    keys = {r[:3] for r in target}
    for day in sorted({r[9] for r in batch}):
        stamp = _norm(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
        rows = [
            tuple(_norm(v) for v in r[:8]) + (stamp, h) for r, h in zip(batch, digests) if r[9] == day
        ]
        new = [r for r in rows if r[:3] not in keys]
        target.update(new)
        keys |= {r[:3] for r in new}
    got = Counter(tuple(_norm(v) for v in r) for r in load_deliveries_into_silver(spark, d).collect())
    assert got == target


def test_file_by_file_csv_load_equals_a_sequential_merge(spark):
    from pyspark.sql.utils import CapturedException

    from silverline.plans import delivery_jobs
    from silverline.plans.transaction_jobs import LOAD_TIME
    from tests.conftest import data_dir
    from tests.oracle import _norm

    d = data_dir("sf0.01")
    landing = spark.read.parquet(f"{d}/landing_lines.parquet")
    claims = delivery_jobs.delivered_claims(landing, keep=("FILE_NAME",)).cache()
    contracts = delivery_jobs.delivered_contracts(landing).cache()
    target = Counter(tuple(_norm(v) for v in r) for r in spark.read.parquet(f"{d}/silver_transactions.parquet").collect())
    keys = {r[:3] for r in target}
    files = sorted(r[0] for r in landing.where(F.col("FEED") == "claims").select("FILE_NAME").distinct().collect())
    for name in files:
        try:
            rows = claims_to_transactions(claims.where(F.col("FILE_NAME") == name), contracts, LOAD_TIME).collect()
        except CapturedException:
            continue  # a run with a malformed paired claim id changes nothing
        new = [tuple(_norm(v) for v in r) for r in rows if tuple(r)[:3] not in keys]
        target.update(new)
        keys |= {r[:3] for r in new}
    got = Counter(tuple(_norm(v) for v in r) for r in delivery_jobs.csv_deliveries_to_transactions(spark, d).collect())
    assert got == target


def test_only_the_claims_of_pending_deliveries_are_paired(spark, scratch, capsys):
    claims, contracts = frames(spark)
    claims.write.parquet(f"{scratch}/claims")
    paired = pair_claims_with_contracts(spark.read.parquet(f"{scratch}/claims"), contracts, keep=("DELIVERY_DATE",))
    loads._numbered(paired, "DELIVERY_DATE", loads.batch_values(claims, "DELIVERY_DATE")[:2]).explain()
    assert "In(DELIVERY_DATE" in capsys.readouterr().out


def test_batches_published_together_are_completed_after_a_stop(spark, scratch, monkeypatch):
    claims, contracts = frames(spark)
    paired = keyed_pairs(pair_claims_with_contracts(claims, contracts, keep=("DELIVERY_DATE",)))
    stamp = F.lit(dt.datetime(2024, 1, 1))

    def load(name):
        path = f"{scratch}/{name}"
        return load_batches(spark, paired, path, "DELIVERY_DATE", system_timestamp=stamp, on_failure="skip"), path

    whole, expected = load("whole")
    move = paths.move
    moved = []

    def stop_after_one(spark, source, destination):
        if moved:
            raise OSError("stopped")
        moved.append(source)
        move(spark, source, destination)

    monkeypatch.setattr(loads, "MOVES_AT_ONCE", 1)
    monkeypatch.setattr(paths, "move", stop_after_one)
    with pytest.raises(OSError):
        load("stopped")
    monkeypatch.setattr(paths, "move", move)
    again, path = load("stopped")
    assert again.skipped_committed == len(whole.batches) > 2
    assert rows(spark, path) == rows(spark, expected)
