"""Catalog objects: the listings database, typed tables, loads and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)} LOCATION '{location}'")


def create_table(spark: SparkSession, table: str, schema: T.StructType, format: str = "parquet") -> None:
    """Creates a typed managed table if absent; an existing table is reused as it is."""
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING {format}")


def insert_into(df: DataFrame, table: str, by_name: bool = False, overwrite: bool = False) -> None:
    """Loads ``df`` into ``table``: by position (the historical load) or by column name."""
    if by_name:
        target = df.sparkSession.table(table).columns
        df = df.select(*target)
    df.write.insertInto(table, overwrite=overwrite)


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Registers ``df`` as a temporary view and runs ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
