"""Stored tables: read by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze claims."""
    return read_table(spark, tables_dir, "claims")


def contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze contracts."""
    return read_table(spark, tables_dir, "contracts")


def silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver transactions table."""
    return read_table(spark, tables_dir, "silver_transactions")


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV files, one row per line."""
    return read_table(spark, tables_dir, "landing_lines")


def job_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declarative job specs."""
    return read_table(spark, tables_dir, "job_specs")
