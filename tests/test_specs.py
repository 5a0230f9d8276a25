import os

import pytest

from silverline.plans.spec_jobs import SpecError, parse_spec, run_spec, run_specs

PEOPLE_SPEC = """
transformation-csv:
  name: people-ages
  input_tables:
    - name: PEOPLE
      path: data/bronze/people
      schema: id INT, name STRING, age INT
  output_table: data/silver/people
  output_schema: id INT, name STRING, age_some_time_in_the_past INT
  write_mode: merge
  merge_columns: [id]
  sql_query: SELECT id, name, age - 5 AS age_some_time_in_the_past FROM PEOPLE
  udfs: [GENERATE_NSE_ID]
  spark_config: local
"""


def _people(base):
    os.makedirs(f"{base}/data/bronze/people")
    with open(f"{base}/data/bronze/people/p.csv", "w", encoding="utf-8") as fh:
        fh.write("id,name,age\n1,aaa,50\n2,bbb,30\n3,ccc,40\n")


def test_spec_model_defaults():
    spec = parse_spec(PEOPLE_SPEC)
    assert spec.merge_columns == ("id",)
    t = spec.inputs[0]
    assert (t.dialect.header, t.dialect.delimiter, t.dialect.date_format, t.dialect.timestamp_format) == (
        True,
        ",",
        "dd.MM.yyyy",
        "dd.MM.yyyy HH:mm",
    )


@pytest.mark.parametrize(
    "change",
    [
        ("transformation-csv:", "transformation-jdbc:"),
        ("  write_mode: merge", "  write_mode: upsert"),
        ("  merge_columns: [id]\n", ""),
        ("  spark_config: local\n", ""),
        ("      path: data/bronze/people\n", ""),
    ],
)
def test_broken_specs_are_invalid(change):
    with pytest.raises(SpecError):
        parse_spec(PEOPLE_SPEC.replace(*change))


def test_run_loads_then_replay_adds_nothing(spark, scratch):
    _people(scratch)
    first = run_spec(spark, PEOPLE_SPEC, scratch)
    assert (first.status, first.rows_written) == ("loaded", 3)
    again = run_spec(spark, PEOPLE_SPEC, scratch)
    assert (again.status, again.rows_written) == ("loaded", 0)
    ages = sorted(r.age_some_time_in_the_past for r in spark.read.parquet(f"{scratch}/data/silver/people").collect())
    assert ages == [25, 35, 45]


def test_statuses(spark, scratch):
    _people(scratch)
    assert run_spec(spark, PEOPLE_SPEC.replace("GENERATE_NSE_ID", "make_hash"), scratch).status == "unknown_function"
    assert run_spec(spark, PEOPLE_SPEC.replace("FROM PEOPLE", "FROM NOPE"), scratch).status == "failed"
    empty = run_spec(spark, PEOPLE_SPEC.replace("FROM PEOPLE", "FROM PEOPLE WHERE id > 99"), scratch)
    assert empty.status == "empty"
    assert not os.path.exists(f"{scratch}/data/silver/people")
    assert run_spec(spark, "not: [valid", scratch).status == "invalid"


def test_a_spec_does_not_see_views_or_functions_of_an_earlier_one(spark, scratch):
    _people(scratch)
    assert run_spec(spark, PEOPLE_SPEC, scratch).status == "loaded"
    assert not spark.catalog.tableExists("PEOPLE")
    borrowed = PEOPLE_SPEC.replace("name: PEOPLE", "name: OTHERS").replace("data/silver/people", "data/silver/others")
    assert run_spec(spark, borrowed, scratch).status == "failed"
    unlisted = PEOPLE_SPEC.replace("  udfs: [GENERATE_NSE_ID]\n", "").replace("SELECT id", "SELECT generate_nse_id(name), id")
    assert run_spec(spark, unlisted, scratch).status == "failed"


def test_a_failed_spec_leaves_no_target(spark, scratch):
    _people(scratch)
    bad = PEOPLE_SPEC.replace("age - 5", "CAST(name AS INT)")
    assert run_spec(spark, bad, scratch).status == "failed"
    assert not os.path.exists(f"{scratch}/data/silver/people")
    assert run_spec(spark, PEOPLE_SPEC, scratch).status == "loaded"


def test_null_text_options_are_invalid():
    with pytest.raises(SpecError):
        parse_spec(PEOPLE_SPEC.replace("      path: data/bronze/people\n", "      path: data/bronze/people\n      date_format: null\n"))


def test_named_function_is_callable_from_sql(spark, scratch):
    _people(scratch)
    spec = PEOPLE_SPEC.replace(
        "age - 5 AS age_some_time_in_the_past", "age - 5 AS age_some_time_in_the_past, generate_nse_id(name) AS d"
    ).replace("output_schema: id INT, name STRING, age_some_time_in_the_past INT", "output_schema: id INT, d STRING")
    assert run_spec(spark, spec, scratch).status == "loaded"
    got = {r.id: r.d for r in spark.read.parquet(f"{scratch}/data/silver/people").collect()}
    assert got[1] == "918d7099b77c7a06634c62ccaf5ebac7"  # MD4 of "aaa"


def test_run_specs_in_byte_order(spark, scratch):
    _people(scratch)
    specs = spark.createDataFrame(
        [
            ("b-people", "transformation-csv", PEOPLE_SPEC),
            ("a-broken", "transformation-csv", PEOPLE_SPEC.replace("  merge_columns: [id]\n", "")),
            ("B-people", "transformation-csv", PEOPLE_SPEC),
        ],
        "SPEC_NAME string, SPEC_KIND string, BODY string",
    )
    got = [tuple(r) for r in run_specs(spark, specs, scratch).collect()]
    assert got == [("B-people", "loaded", 3), ("a-broken", "invalid", 0), ("b-people", "loaded", 0)]
