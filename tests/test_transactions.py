import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from silverline.operators.transactions import claims_to_transactions
from silverline.schemas import CONTRACTS_SCHEMA

# Contracts and claims made up for the test; each claim shows one edge of the rules.
CONTRACTS_CSV = """SOURCE_SYSTEM,CONTRACT_ID,CONTRACT_TYPE,INSURED_PERIOD_FROM,INSUDRED_PERIOD_TO,CREATION_DATE
Contract_SR_North,1,Direct,01.01.2020,31.12.2020,15.12.2019 09:30
,2,Direct,01.01.2021,31.12.2021,15.12.2020 09:30
Contract_SR_East,3,Direct,01.01.2021,31.12.2021,15.12.2020 09:30
West,3,Direct,01.01.2021,31.12.2021,15.12.2020 09:30
"""

CLAIMS_CSV = """SOURCE_SYSTEM,CLAIM_ID,CONTRACT_SOURCE_SYSTEM,CONTRAT_ID,CLAIM_TYPE,DATE_OF_LOSS,AMOUNT,CREATION_DATE
S,CL_101,Contract_SR_North,1,1,03.02.2020,100.5,04.02.2020 10:15
S,RX_101,Contract_SR_North,1,2,05.02.2020,200,06.02.2020 11:00
S,RX_102,,2,2,01.03.2021,1.234565,02.03.2021 08:00
S,ZZ_103,,2,,2021-03-01,"1,5",02.03.2021 08:00:30
S,CL_104,Contract_SR_East,3,9,10.04.2021,-7,11.04.2021 23:59
S,CL_0105,Contract_SR_North,1,1,29.02.2020,0,01.03.2020 00:00
S,,Contract_SR_North,1,1,01.05.2020,5,02.05.2020 12:00
S,CL_110,Contract_SR_North,99,1,01.05.2020,5,02.05.2020 12:00
"""

LOAD = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def _d(s):
    return None if s is None else dt.date.fromisoformat(s)


EXPECTED = [
    ("North", 1, 101, "Private", "COINSURANCE", "100.50000", "2020-02-03", "2020-02-04 10:15:00", "7ee821314bde906ace4bcbaf9359aee6"),
    ("North", 1, 101, "Corporate", "REINSURANCE", "200.00000", "2020-02-05", "2020-02-06 11:00:00", "902dd9a4e04d5c33c6b22ef95f03ac1a"),
    ("Europe 3", 2, 102, "Corporate", "REINSURANCE", "1.23457", "2021-03-01", "2021-03-02 08:00:00", "9eebb2601aca352f6718ee138f790682"),
    ("Europe 3", 2, 103, "Unknown", "UNKNOWN", "15.00000", None, None, "cdfffebefa6feefeaa1cae0bb63f1e54"),
    ("East", 3, 104, "Unknown", "COINSURANCE", "-7.00000", "2021-04-10", "2021-04-11 23:59:00", "b4e062394990821f50552adc758af194"),
    ("West", 3, 104, "Unknown", "COINSURANCE", "-7.00000", "2021-04-10", "2021-04-11 23:59:00", "b4e062394990821f50552adc758af194"),
    ("North", 1, 105, "Private", "COINSURANCE", "0.00000", "2020-02-29", "2020-03-01 00:00:00", "26a878f1e3db9cb443a936b510f4144a"),
]


def _files(scratch, claims_text=CLAIMS_CSV):
    cdir = f"{scratch}/claims"
    kdir = f"{scratch}/contracts"
    import os

    os.makedirs(cdir)
    os.makedirs(kdir)
    with open(f"{cdir}/claims.csv", "w", encoding="utf-8") as fh:
        fh.write(claims_text)
    with open(f"{kdir}/contracts.csv", "w", encoding="utf-8") as fh:
        fh.write(CONTRACTS_CSV)
    return cdir, kdir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_transactions_equal_sql_plus_digest_on_the_shared_tables(spark, sf):
    from collections import Counter

    import pyarrow as pa

    from silverline.functions.md4 import md4_hex_array
    from silverline.operators.transactions import TRANSACTIONS_WITHOUT_DIGEST_SQL
    from tests.conftest import data_dir
    from tests.oracle import _norm, duck

    d = data_dir(sf)
    rows = duck(d).execute(TRANSACTIONS_WITHOUT_DIGEST_SQL).fetchall()
    digests = md4_hex_array(pa.array([r[-1] for r in rows], type=pa.string())).to_pylist()
    expected = Counter(tuple(_norm(v) for v in r[:-1]) + (h,) for r, h in zip(rows, digests))
    claims = spark.read.parquet(f"{d}/claims.parquet")
    contracts = spark.read.parquet(f"{d}/contracts.parquet")
    out = claims_to_transactions(claims, contracts, LOAD).drop("SYSTEM_TIMESTAMP")
    got = Counter(tuple(_norm(v) for v in r) for r in out.collect())
    assert got == expected


def test_totals_fail_on_a_paired_claim_without_a_number_only(spark):
    from silverline.operators import reports
    from silverline.schemas import CLAIMS_SCHEMA, CONTRACTS_SCHEMA

    contracts = spark.createDataFrame([("North", 1, "Direct", None, None, None)], CONTRACTS_SCHEMA)

    def totals(contract_id):
        # a made-up claim whose id has no number
        bad = ("S", "CL_x", None, contract_id, "1", None, None, None, None)
        claims = spark.createDataFrame([("S", "CL_1", None, 1, "1", None, None, None, None), bad], CLAIMS_SCHEMA)
        return reports.monthly_loss_totals(claims, contracts).select("ROWS")

    assert [r.ROWS for r in totals(99).collect()] == [1]
    with pytest.raises(Exception, match="no INT number token"):
        totals(1).collect()


def test_claims_with_a_digest_are_those_with_an_id(spark, scratch):
    from silverline.plans.column_jobs import claims_with_digest_only

    day = dt.date(2021, 1, 31)
    rows = [("abc", day), ("", day), (None, day), ("abc", day)]
    claims = spark.createDataFrame(rows, "CLAIM_ID string, DELIVERY_DATE date").withColumn("AMOUNT", F.lit(1))
    claims.write.parquet(f"{scratch}/claims.parquet")
    got = sorted(tuple(r) for r in claims_with_digest_only(spark, scratch).collect())
    # the digests are those of the MD4 standard's own examples
    known = {"": "31d6cfe0d16ae931b73c59d7e0c089c0", "abc": "a448017aaf21d8525fc10ae87aa6729d"}
    assert got == [("", day, known[""]), ("abc", day, known["abc"]), ("abc", day, known["abc"])]
