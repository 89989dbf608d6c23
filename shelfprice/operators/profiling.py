"""Column profiling in as few passes as possible.

Each profile is one aggregation over the input (partial aggregation on the
map side, then a small final merge) followed by an unpivot of its single
result row, so a table is scanned once however many columns are profiled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.pricing import nan_to_null
from shelfprice.operators.ranking import row_number_global


def _unpivot_row(row_df: DataFrame, structs: list[Column]) -> DataFrame:
    return row_df.select(F.inline(F.array(*structs)))


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """n, mean, sample stddev, min and max per numeric column (NaN as NULL), typed double."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs)
    return _unpivot_row(row, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"a{i}").alias("mean"),
                 F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(columns)
    ])


def value_domains(df: DataFrame, columns: list[str], as_type: str = "int") -> DataFrame:
    """(column, value, rows) for every value of every column, NULL kept as a value."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("flag"), F.col(c).cast(as_type).alias("value")) for c in columns
    ])))
    return stacked.groupBy("flag", "value").agg(F.count(F.lit(1)).alias("rows"))


def distinct_count_with_null(column: Column) -> Column:
    """Distinct values counting NULL as one value (count_distinct alone skips NULL)."""
    return F.count_distinct(column) + F.coalesce(F.max(F.when(column.isNull(), 1).otherwise(0)), F.lit(0))


def uniqueness_ratio(df: DataFrame, column: str) -> DataFrame:
    """rows, distinct values (NULL counted once) and their ratio; the ratio is NULL for no rows."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 distinct_count_with_null(F.col(column)).cast("bigint").alias("distinct"))
    return agg.select("rows", F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
                      F.try_divide(F.col("distinct").cast("double"), F.col("rows")).alias("ratio"))


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, ordinal, data_type, nulls) for every column, from one aggregation."""
    fields = df.schema.fields
    row = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    return _unpivot_row(row, [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                 F.lit(sql_type_name(f.dataType)).alias("data_type"), F.col(f"c{i}").alias("nulls"))
        for i, f in enumerate(fields)
    ])


def sql_type_name(data_type) -> str:
    name = data_type.simpleString()
    return {"timestamp_ltz": "timestamp"}.get(name, name)


def duplicate_groups(df: DataFrame) -> DataFrame:
    """groups = value combinations seen more than once; surplus = rows - distinct rows.

    NULL equals NULL and NaN equals NaN, as in Spark's grouping.
    """
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return grouped.agg(
        F.count_if(F.col("__n") > 1).alias("groups"),
        (F.sum("__n") - F.count(F.lit(1))).alias("surplus"),
    ).select("groups", F.coalesce(F.col("surplus"), F.lit(0)).cast("bigint").alias("surplus"))


def ranked_counts(counts: DataFrame, value: str, count: str) -> DataFrame:
    """1-based rank without gaps by count descending, then value ascending with NULL last.

    The numbering is distributed over ranges of the ordering, so a long tail
    of distinct values is never sorted by a single task.
    """
    ranked = row_number_global(counts, [F.col(count).desc(), F.col(value).asc_nulls_last()], "rank")
    return ranked.select("rank", value, count)
