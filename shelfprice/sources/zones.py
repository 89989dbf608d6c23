"""Storage zones: columnar snapshots, CSV landing files and file listings.

Snapshots default to Parquet. Writing one adds a version and then switches readers
to it, so a stopped job leaves the snapshot before, and jobs that still read that
one are not disturbed. Earlier versions stay until storage rules remove them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfprice.sources.versions import current_version, new_version, publish_version, published_versions

def write_snapshot(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Writes the next version of the snapshot at ``path`` and switches readers to it."""
    version = new_version(path)
    df.write.format(format).save(version)
    publish_version(df.sparkSession, path, version)


def read_snapshot(spark: SparkSession, path: str, format: str = "parquet", version: int | None = None) -> DataFrame:
    """The current version of the snapshot at ``path``, or the one with the given number from 1 on."""
    found = current_version(spark, path) if version is None else published_versions(spark, path)[version - 1]
    if found is None:
        raise FileNotFoundError(f"no snapshot has been published at {path}")
    return spark.read.format(format).load(found)


# Token written, unquoted, for NULL. Spark's reader compares values with the
# null token after unquoting, so the empty string cannot double as NULL.
NULL_TOKEN = "\\N"
CSV_FILE_ROWS = 200_000


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select([change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                      for f in df.schema.fields])


def _ends_like(text: Column, lead: str, null_token: str) -> Column:
    return text.rlike(rf"\A\\{lead}" + re.escape(null_token) + r"\z")


def _escape(df: DataFrame, null_token: str) -> DataFrame:
    """A text that reads like the token, or like an escaped one, gets one more backslash in front."""
    return _texts(df, lambda c: F.when(_ends_like(c, "*", null_token), F.concat(F.lit("\\"), c)).otherwise(c))


def _unescape(df: DataFrame, null_token: str) -> DataFrame:
    return _texts(df, lambda c: F.when(_ends_like(c, "+", null_token), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def write_csv(df: DataFrame, path: str, null_token: str = NULL_TOKEN, file_rows: int = CSV_FILE_ROWS) -> None:
    """Headed CSV replacing the folder; text is always quoted so spaces, empties and breaks survive.

    No file gets more than ``file_rows`` rows, because a file with line breaks in its texts is read by one task.
    """
    (_escape(df, null_token).write.mode("overwrite")
     .option("header", True)
     .option("maxRecordsPerFile", file_rows)
     .option("quoteAll", True)
     .option("escape", '"')
     .option("emptyValue", '""')
     .option("nullValue", null_token)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True,
             null_token: str = NULL_TOKEN) -> DataFrame:
    """Reads headed CSV, with a declared schema when given (inference otherwise).

    ``multi_line`` lets quoted values hold line breaks; such files are read
    whole by one task each, so ``write_csv`` limits the rows of a file.
    """
    reader = (spark.read.option("header", True)
              .option("multiLine", multi_line)
              .option("escape", '"')
              .option("emptyValue", "")
              .option("nullValue", null_token)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
              .option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return _unescape(reader.csv(path), null_token)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` with its size and modification time (contents are not read)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select("path", "length", "modificationTime"))
    return files.select("path", F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("modified_at"))
