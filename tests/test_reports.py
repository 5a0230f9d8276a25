"""Report, audit and history jobs against their SQL statements over the shared tables."""

import pytest
from pyspark.sql import functions as F

from silverline.operators.transactions import TRANSACTIONS_WITHOUT_DIGEST_SQL
from silverline.plans import  report_jobs, transaction_jobs
from silverline.streaming import claims_streams
from tests.conftest import data_dir
from tests.oracle import compare, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    d = data_dir(request.param)
    return d, duck(d)


def test_daily_totals_stream_equals_its_sql(spark, tables):
    from tests.streams import claims_arrivals

    d, con = tables
    src, out, ckpt = claims_arrivals(spark, d)
    claims_streams.stream_daily_totals(spark, src, out, ckpt)
    assert compare(claims_streams.daily_totals(spark, out), con, claims_streams.STREAMING_DAILY_CLAIM_TOTALS_SQL) is None


def test_approximate_distinct_ids_within_five_percent(spark, tables):
    d, con = tables
    est = {r.SOURCE_SYSTEM: r.ESTIMATE for r in report_jobs.approx_distinct_claims_per_system(spark, d).collect()}
    exact = dict(con.execute("SELECT SOURCE_SYSTEM, COUNT(DISTINCT CLAIM_ID) FROM claims GROUP BY 1").fetchall())
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_approximate_quantiles_within_one_percent_rank(spark, tables):
    d, con = tables
    values = {}
    sql = f"WITH t AS ({TRANSACTIONS_WITHOUT_DIGEST_SQL}) SELECT TRANSACTION_DIRECTION, CONFORMED_VALUE FROM t WHERE CONFORMED_VALUE IS NOT NULL"
    for direction, v in con.execute(sql).fetchall():
        values.setdefault(direction, []).append(v)
    for r in report_jobs.approx_amount_quantiles(spark, d).collect():
        vs = sorted(values[r.TRANSACTION_DIRECTION])
        assert r.N == len(vs)
        for q, got in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            share = sum(1 for v in vs if v <= got) / len(vs)
            assert abs(share - q) <= 0.01 + 1 / len(vs)


def test_heavy_contracts(spark, tables):
    d, con = tables
    total = con.execute("SELECT COUNT(*) FROM claims").fetchone()[0]
    exact = dict(con.execute("SELECT CONTRAT_ID, COUNT(*) FROM claims WHERE CONTRAT_ID IS NOT NULL GROUP BY 1").fetchall())
    got = {r.CONTRAT_ID: r.ESTIMATED_ROWS for r in report_jobs.approx_heavy_contracts(spark, d).collect()}
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in got
        if n < 0.005 * total:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.05 * exact[k]


def test_keys_new_vs_loaded_counts(spark, tables):
    d, con = tables
    out = transaction_jobs.keys_new_vs_loaded(spark, d)
    sql = transaction_jobs.KEYS_NEW_VS_LOADED_SQL
    assert compare(out, con, sql) is None
    assert out.where(F.col("STATUS") == "both").count() > 0
