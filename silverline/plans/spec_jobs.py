"""Declarative jobs: a YAML spec names its inputs, a SQL query and a target.

A spec has one top-level key, the job kind, holding:

* ``name``; ``input_tables``: each a view ``name`` and a ``path``. For
  ``transformation-csv`` they are CSV files with a DDL ``schema`` and optional
  ``header`` (true), ``delimiter`` (``,``), ``encoding`` (utf-8),
  ``date_format`` (dd.MM.yyyy) and ``timestamp_format`` (dd.MM.yyyy HH:mm);
  for ``transformation-table`` they are stored tables, each with its ``format``;
* ``output_format``, the target's table format (``parquet`` by default; a
  ``transformation-table`` must name it); ``output_table`` and ``output_schema`` (DDL); ``write_mode`` (``merge``);
  ``merge_columns`` (at least one); ``sql_query``;
* optional ``udfs`` (function names, case-insensitive) and ``cluster_by``
  (inserted rows are written range-partitioned and sorted by these columns);
* ``spark_config``, the name of a session profile (the caller owns the
  session, so it is only recorded).

Running a spec validates it before any work, registers its functions,
reads its inputs under their schemas, evaluates its SQL once into a staging
table, stops there when the result is empty, and otherwise merges the result
insert-only into the target (created empty and typed when missing). Each
spec has a session of its own, so no view or function outlives it, and a
spec that fails leaves no target behind.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from silverline import paths
from silverline.operators import merge
from silverline.operators.conform import conform_to_schema
from silverline.operators.sql import isolated_session, register_functions, sql_over_views, unknown_functions
from silverline.sources.csv import CsvDialect, read_csv

CSV_JOB = "transformation-csv"
TABLE_JOB = "transformation-table"
JOB_KINDS = (CSV_JOB, TABLE_JOB)
WRITE_MODES = ("merge",)


class SpecError(ValueError):
    """A spec that breaks the spec model."""


@dataclass(frozen=True)
class InputTable:
    name: str
    path: str
    schema: str = ""
    dialect: CsvDialect = field(default_factory=CsvDialect)
    table_format: str = ""  # empty for CSV files


@dataclass(frozen=True)
class JobSpec:
    kind: str
    name: str
    inputs: tuple[InputTable, ...]
    output_table: str
    output_schema: str
    write_mode: str
    sql_query: str
    merge_columns: tuple[str, ...]
    functions: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    spark_config: str = ""
    output_format: str = "parquet"


def _required(body: dict, key: str, kind: type | tuple[type, ...] = str):
    if key not in body or body[key] is None:
        raise SpecError(f"missing required field {key!r}")
    value = body[key]
    if not isinstance(value, kind):
        raise SpecError(f"field {key!r} has the wrong type")
    return value


def _str_list(body: dict, key: str) -> tuple[str, ...]:
    value = body.get(key) or []
    if not isinstance(value, list) or not all(isinstance(v, str) for v in value):
        raise SpecError(f"field {key!r} must be a list of strings")
    return tuple(value)


def _format(body: dict, key: str) -> str:
    value = _required(body, key)
    if value not in merge.FILE_FORMATS:
        raise SpecError(f"field {key!r} must be one of {merge.FILE_FORMATS}, not {value!r}")
    return value


def _input(entry, kind: str) -> InputTable:
    if not isinstance(entry, dict):
        raise SpecError("an input table must be a mapping")
    if kind == TABLE_JOB:
        return InputTable(_required(entry, "name"), _required(entry, "path"), table_format=_format(entry, "format"))
    defaults = CsvDialect()
    header = entry.get("header", defaults.header)
    if not isinstance(header, bool):
        raise SpecError("field 'header' must be true or false")
    texts = {}
    for key in ("delimiter", "encoding", "date_format", "timestamp_format"):
        texts[key] = entry.get(key, getattr(defaults, key))
        if not isinstance(texts[key], str):
            raise SpecError(f"field {key!r} must be text")
    dialect = CsvDialect(header=header, **texts)
    return InputTable(_required(entry, "name"), _required(entry, "path"), _required(entry, "schema"), dialect)


def parse_spec(text: str) -> JobSpec:
    """Parse and validate a YAML spec; raises SpecError when it breaks the model."""
    try:
        import yaml
    except ImportError as exc:
        raise RuntimeError("reading job specs needs PyYAML") from exc
    try:
        doc = yaml.safe_load(text)
    except yaml.YAMLError as exc:
        raise SpecError(f"not valid YAML: {exc}") from exc
    if not isinstance(doc, dict) or len(doc) != 1:
        raise SpecError("a spec has exactly one top-level key, the job kind")
    kind, body = next(iter(doc.items()))
    if kind not in JOB_KINDS:
        raise SpecError(f"unknown job kind {kind!r}")
    if not isinstance(body, dict):
        raise SpecError("the job kind must hold a mapping")
    inputs = _required(body, "input_tables", list)
    write_mode = _required(body, "write_mode")
    if write_mode not in WRITE_MODES:
        raise SpecError(f"write_mode must be one of {WRITE_MODES}, not {write_mode!r}")
    merge_columns = _str_list(body, "merge_columns")
    if write_mode == "merge" and not merge_columns:
        raise SpecError("a merge needs at least one merge column")
    return JobSpec(
        kind=kind,
        name=_required(body, "name"),
        inputs=tuple(_input(e, kind) for e in inputs),
        output_table=_required(body, "output_table"),
        output_schema=_required(body, "output_schema"),
        write_mode=write_mode,
        sql_query=_required(body, "sql_query"),
        merge_columns=merge_columns,
        functions=_str_list(body, "udfs"),
        cluster_by=_str_list(body, "cluster_by"),
        spark_config=_required(body, "spark_config"),
        output_format=_format(body, "output_format") if kind == TABLE_JOB or "output_format" in body else "parquet",
    )


@dataclass
class JobResult:
    name: str
    status: str  # invalid, unknown_function, failed, empty or loaded
    rows_written: int = 0
    message: str = ""


def _resolve(base_dir: str, path: str) -> str:
    if "://" in path or os.path.isabs(path):
        return path
    return f"{base_dir.rstrip('/')}/{path}"


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


def _read_input(spark: SparkSession, table: InputTable, base_dir: str) -> DataFrame:
    path = _resolve(base_dir, table.path)
    if table.table_format:
        return merge.read_target(spark, path, table.table_format)
    return read_csv(spark, path, _schema(spark, table.schema), table.dialect)


def _evaluate(spark: SparkSession, spec: JobSpec, base_dir: str, staged: str) -> int:
    """Write the rows of the spec's query, in the output schema, to ``staged``; how many there are."""
    register_functions(spark, list(spec.functions))
    inputs = {t.name: _read_input(spark, t, base_dir) for t in spec.inputs}
    result = sql_over_views(spark, inputs, spec.sql_query)
    target = _resolve(base_dir, spec.output_table)
    stored = paths.has_data_files(spark, target)
    schema = merge.read_target(spark, target, spec.output_format).schema if stored else _schema(spark, spec.output_schema)
    known = {c.lower() for c in result.columns}
    if any(f.name.lower() not in known for f in schema.fields) and result.isEmpty():
        return 0
    return merge.append_counted(conform_to_schema(result, schema), staged, "evaluate_spec")


def run_spec(spark: SparkSession, spec_text: str, base_dir: str, name: str = "") -> JobResult:
    """Run one spec; relative paths resolve against ``base_dir``."""
    try:
        spec = parse_spec(spec_text)
    except SpecError as exc:
        return JobResult(name, "invalid", 0, str(exc))
    name = name or spec.name
    unknown = unknown_functions(spec.functions)
    if unknown:
        return JobResult(name, "unknown_function", 0, f"unknown function(s) {unknown}")
    own = isolated_session(spark)
    staged = paths.fresh_dir(spark, "spec-result")
    try:
        if _evaluate(own, spec, base_dir, staged) == 0:
            return JobResult(name, "empty", 0, "the result has no rows; nothing written")
        written = merge.merge_insert_only(
            own,
            own.read.parquet(staged),
            _resolve(base_dir, spec.output_table),
            list(spec.merge_columns),
            _schema(own, spec.output_schema),
            cluster_by=list(spec.cluster_by),
            table_format=spec.output_format,
        )
    except Exception as exc:
        return JobResult(name, "failed", 0, f"{type(exc).__name__}: {str(exc)[:500]}")
    finally:
        paths.remove_own(spark, staged)
    return JobResult(name, "loaded", written.rows_written)


def run_chain(spark: SparkSession, specs: Sequence[str], base_dir: str) -> list[JobResult]:
    """Run specs one after the other, each on what the ones before it stored.

    All are validated before the first starts. The chain stops at the first
    one that fails; an empty result is no failure.
    """
    for text in specs:
        parse_spec(text)
    results = []
    for text in specs:
        results.append(run_spec(spark, text, base_dir))
        if results[-1].status not in ("loaded", "empty"):
            break
    return results


RESULT_SCHEMA = StructType(
    [
        StructField("SPEC_NAME", StringType(), True),
        StructField("STATUS", StringType(), True),
        StructField("ROWS_WRITTEN", LongType(), True),
    ]
)


def run_specs(spark: SparkSession, specs: DataFrame, base_dir: str) -> DataFrame:
    """Run every spec of a specs table (SPEC_NAME, SPEC_KIND, BODY) once, in byte order of name.

    Specs are job definitions, a handful of rows, so they are read to the
    driver; each job's data work runs on the cluster.
    """
    rows = specs.select("SPEC_NAME", "SPEC_KIND", "BODY").collect()
    results = []
    for r in sorted(rows, key=lambda r: r["SPEC_NAME"].encode("utf-8")):
        body = r["BODY"]
        if r["SPEC_KIND"] not in JOB_KINDS:
            res = JobResult(r["SPEC_NAME"], "invalid", 0, f"unknown job kind {r['SPEC_KIND']!r}")
        else:
            res = run_spec(spark, body, base_dir, r["SPEC_NAME"])
        results.append((r["SPEC_NAME"], res.status, int(res.rows_written)))
    return spark.createDataFrame(results, RESULT_SCHEMA).select(
        "SPEC_NAME", "STATUS", F.col("ROWS_WRITTEN").cast("bigint").alias("ROWS_WRITTEN")
    )
