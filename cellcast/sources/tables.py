"""Readers for the input tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcast.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the input tables stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(tables_dir, name))


def demand_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "demand_history")


def labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_rows")


def scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scoring_rows")


def candidate_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "candidate_forecasts")


def backtest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "backtest_rows")
