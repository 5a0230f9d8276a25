import pytest

from silverline.plans.chain_jobs import GOLD_SPEC, LOSSES_BY_YEAR_SQL, losses_by_year_from_specs
from silverline.plans.spec_jobs import SpecError, parse_spec, run_chain
from tests.conftest import data_dir
from tests.oracle import compare, duck

STEP = """
transformation-table:
  name: {name}
  input_tables:
    - {{name: T, path: {source}, format: orc}}
  output_table: {target}
  output_format: {format}
  output_schema: k INT, n BIGINT
  write_mode: merge
  merge_columns: [k]
  sql_query: SELECT k, {n} AS n FROM T GROUP BY k
  spark_config: local
"""


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_chained_jobs_equal_the_merge_summed_up(spark, tables):
    assert compare(losses_by_year_from_specs(spark, data_dir(tables)), duck(data_dir(tables)), LOSSES_BY_YEAR_SQL) is None


def test_a_chain_goes_through_stored_formats_and_stops_at_a_failure(spark, scratch):
    spark.createDataFrame([(1,), (1,), (2,)], "k int").write.orc(f"{scratch}/a")
    count = STEP.format(name="count", source="a", target="b", format="orc", n="COUNT(*)")
    double = STEP.format(name="double", source="b", target="c", format="parquet", n="2 * SUM(n)")
    assert [r.status for r in run_chain(spark, [count, double], scratch)] == ["loaded", "loaded"]
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/c").collect()} == {(1, 4), (2, 2)}
    broken = STEP.format(name="broken", source="a", target="d", format="orc", n="SUM(nowhere)")
    assert [r.status for r in run_chain(spark, [broken, double], scratch)] == ["failed"]


@pytest.mark.parametrize("change", [("format: orc}", "format: text}"), (", format: orc}", "}"), ("  output_format: orc\n", "")])
def test_formats_are_required_and_known(change):
    with pytest.raises(SpecError):
        parse_spec(GOLD_SPEC.replace(*change))


def test_nothing_runs_before_all_specs_are_valid(spark, scratch):
    spark.createDataFrame([(1,)], "k int").write.orc(f"{scratch}/a")
    good = STEP.format(name="count", source="a", target="b", format="orc", n="COUNT(*)")
    with pytest.raises(SpecError):
        run_chain(spark, [good, good.replace("merge_columns: [k]", "merge_columns: []")], scratch)
    with pytest.raises(Exception):
        spark.read.orc(f"{scratch}/b")
