import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from silverline.operators import development, history


def test_top_k_with_ties_matches_brute_force_with_a_hot_group(spark):
    rnd = random.Random(7)
    data = []
    for i in range(4000):
        g = 0 if i % 3 == 0 else rnd.randint(1, 40)  # group 0 holds a third of the rows
        v = None if i % 97 == 0 else Decimal(rnd.randint(0, 60))
        data.append((g, f"c{i % 500}", v))
    data += [(5, "dup", Decimal(99))] * 4  # exact repeats tie at the top
    df = spark.createDataFrame(data, "g int, id string, v decimal(16,5)")
    got = Counter(tuple(r) for r in history.top_k_with_ties(df, ["g"], "v", 3).select("g", "id", "v", "RANK").collect())
    want = Counter()
    for g in {r[0] for r in data}:
        vs = [r for r in data if r[0] == g and r[2] is not None]
        for r in vs:
            rank = 1 + sum(1 for o in vs if o[2] > r[2])
            if rank <= 3:
                want[(g, r[1], r[2], rank)] += 1
    assert got == want


def test_top_k_over_the_whole_table(spark):
    df = spark.createDataFrame([(i, Decimal(i % 10)) for i in range(200)], "id int, v decimal(16,5)")
    got = history.top_k_with_ties(df, [], "v", 5)
    ranks = sorted(r.RANK for r in got.collect())
    assert ranks == [1] * 20  # twenty rows share the top value 9


def test_running_total_shares_values_between_peers(spark):
    t = dt.datetime(2021, 1, 1)
    data = [
        (1, "a", t, Decimal(1)),
        (1, "b", t, Decimal(2)),  # peer of a
        (1, "c", t + dt.timedelta(days=40), None),
        (1, "d", t + dt.timedelta(days=90), Decimal(4)),
        (2, "e", t, None),
        (2, "f", t + dt.timedelta(days=1), Decimal(5)),
        (None, "g", t, Decimal(7)),
        (3, "h", None, Decimal(7)),
    ]
    df = spark.createDataFrame(data, "g int, id string, ts timestamp, v decimal(16,5)")
    out = {r.id: r.R for r in history.running_total(df, "g", "ts", "v", "R", chunk_seconds=30 * 86400).collect()}
    assert out == {"a": Decimal(3), "b": Decimal(3), "c": Decimal(3), "d": Decimal(7), "e": None, "f": Decimal(5)}


def test_as_of_picks_the_version_in_force_per_system(spark):
    t = dt.datetime(2021, 1, 1)
    d = dt.date
    contracts = spark.createDataFrame(
        [
            ("A", 1, "x", d(2021, 1, 1), d(2021, 12, 31), t),
            ("A", 1, "x", d(2021, 1, 1), d(2022, 12, 31), t),  # same instant, longer period wins
            ("A", 1, "x", d(2022, 1, 1), d(2022, 12, 31), t + dt.timedelta(days=100)),
            (None, 1, "x", d(2020, 1, 1), d(2020, 12, 31), t + dt.timedelta(days=5)),
            ("B", 1, "x", d(2020, 1, 1), d(2020, 12, 31), None),
        ],
        "SOURCE_SYSTEM string, CONTRACT_ID bigint, CONTRACT_TYPE string, INSURED_PERIOD_FROM date, INSUDRED_PERIOD_TO date, CREATION_DATE timestamp",
    )
    claims = spark.createDataFrame(
        [("c1", 1, t + dt.timedelta(days=10)), ("c2", 1, t - dt.timedelta(days=1)), ("c3", 1, t + dt.timedelta(days=200))],
        "CLAIM_ID string, CONTRAT_ID bigint, CREATION_DATE timestamp",
    )
    got = sorted(
        (r.CLAIM_ID, r.SOURCE_SYSTEM or "-", r.INSUDRED_PERIOD_TO.isoformat())
        for r in history.contract_as_of_claim(claims, contracts).collect()
    )
    assert got == [("c1", "-", "2020-12-31"), ("c1", "A", "2022-12-31"), ("c3", "-", "2020-12-31"), ("c3", "A", "2022-12-31")]


def test_latest_version_breaks_ties_and_counts_distinct_rows(spark):
    t = dt.datetime(2021, 1, 1)
    d = dt.date(2021, 1, 1)
    rows = [
        ("A", 1, "Pool share", d, d, t),
        ("A", 1, "Direct", d, d, t),
        ("A", 1, "Direct", d, d, t),
        ("A", 1, None, d, d, None),
        (None, 2, None, d, None, t),
    ]
    df = spark.createDataFrame(
        rows,
        "SOURCE_SYSTEM string, CONTRACT_ID bigint, CONTRACT_TYPE string, INSURED_PERIOD_FROM date, INSUDRED_PERIOD_TO date, CREATION_DATE timestamp",
    )
    got = {(r.SOURCE_SYSTEM, r.CONTRACT_ID): (r.CONTRACT_TYPE, r.VERSIONS) for r in history.contract_latest_version(df).collect()}
    assert got == {("A", 1): ("Direct", 3), (None, 2): (None, 1)}


def test_latest_claim_version_keeps_distinct_rows_of_the_last_delivery(spark):
    d1, d2 = dt.date(2021, 1, 31), dt.date(2021, 2, 28)
    df = spark.createDataFrame(
        [("CL_1", 1, d1), ("CL_1", 2, d2), ("CL_1", 2, d2), ("CL_1", 3, d2), ("cl_1", 9, d1), (None, 5, d2)],
        "CLAIM_ID string, AMOUNT int, DELIVERY_DATE date",
    )
    got = Counter(tuple(r) for r in history.latest_claim_version(df).collect())
    assert got == Counter({("CL_1", 2, d2): 1, ("CL_1", 3, d2): 1, ("cl_1", 9, d1): 1})


def test_more_claims_are_dealt_over_more_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(development, "ROWS_PER_TASK", 10)
    development.claim_history(spark.range(101).selectExpr("'CL_' || id AS CLAIM_ID", "DATE'2021-01-31' AS DELIVERY_DATE", "id AS AMOUNT")).explain()
    assert ", 11), REPARTITION_BY_NUM" in capsys.readouterr().out
