"""Operators on small hand-built frames."""

import pytest
from pyspark.sql import functions as F

from shelfprice.operators import profiling as prof
from shelfprice.operators.encoding import bucket_rare, fit_vocabulary, one_hot
from shelfprice.operators.imputation import apply_fills, fill_values
from shelfprice.operators.sketches import heavy_hitters
from shelfprice.operators.upsert import latest_by_key


def test_mean_and_median_fills(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    mean, = fill_values(df, ["x"], [])
    median, = fill_values(df, [], ["x"])
    assert (mean.value, mean.nulls) == (4.0, 1)
    assert (median.value, median.estimate) == (3.0, 2.5)
    filled = apply_fills(df, [median]).collect()
    assert sorted(r["x"] for r in filled) == [1.0, 2.0, 3.0, 3.0, 10.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    mean, = fill_values(df, ["x"], [])
    assert mean.value is None and mean.nulls == 2
    assert all(r["x"] is None for r in apply_fills(df, [mean]).collect())


def test_vocabulary_tie_break_and_null(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "b", "a", "a", None, None, None, "others", "others", "others"]],
                               "t string")
    vocab = fit_vocabulary(df, "t", 1)
    assert vocab.values == ("a",)
    rows = df.select("t", bucket_rare(F.col("t"), vocab.values).alias("b"), *one_hot(F.col("t"), vocab)).collect()
    for r in rows:
        assert r["b"] == ("a" if r["t"] == "a" else "others")
        indicators = [r[c] for c in vocab.rank_columns] + [r[vocab.others_column]]
        assert sum(indicators) == 1


def test_distinct_count_counts_null_once(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "t string")
    assert df.agg(prof.distinct_count_with_null(F.col("t"))).first()[0] == 2


def test_duplicate_groups_and_dedup(spark):
    df = spark.createDataFrame([(v,) for v in "aaabbc"], "t string")
    row = prof.duplicate_groups(df).first()
    assert (row["groups"], row["surplus"]) == (2, 3)
    assert df.dropDuplicates().count() == 3


def test_null_profile_one_aggregate(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "a int, b string")
    rows = {r["column_name"]: r for r in prof.null_profile(df).collect()}
    assert rows["a"]["nulls"] == 1 and rows["b"]["nulls"] == 2 and rows["b"]["data_type"] == "string"
    plan = prof.null_profile(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") <= 1


def test_heavy_hitters_match_exact_counts(spark):
    values = ["big"] * 500 + ["mid"] * 50 + ["small"] * 4 + [f"tail{i}" for i in range(446)]
    df = spark.createDataFrame([(v,) for v in values], "t string").repartition(4)
    got = {r["item"]: r["est"] for r in heavy_hitters(df, "t", min_share=0.01, error_share=0.0005).collect()}
    assert set(got) == {"big", "mid"}
    assert abs(got["big"] - 500) <= 0.0005 * len(values) + 1
    assert abs(got["mid"] - 50) <= 0.0005 * len(values) + 1


def test_latest_by_key_is_order_independent(spark):
    schema = ("asin string, product_title string, fetched_at string, landed_at string, "
              "search_term string, product_url string, run_id bigint")
    rows = [
        ("A", "old", "2025-01-01 00:00:00", "2025-01-01 00:00:00", "x", "u1", 1),
        ("A", "new", "2025-01-02 00:00:00", "2025-01-02 00:00:00", "y", "u1", 2),
        ("A", "late-but-older", "2025-01-01 12:00:00", "2025-02-01 00:00:00", "a", "u0", 3),
        ("B", "tie-b", "2025-01-02 00:00:00", "2025-01-03 00:00:00", "b", "u1", 2),
        ("B", "tie-a", "2025-01-02 00:00:00", "2025-01-03 00:00:00", "a", "u9", 2),
    ]
    df = spark.createDataFrame(rows, schema).withColumns(
        {"fetched_at": F.col("fetched_at").cast("timestamp"), "landed_at": F.col("landed_at").cast("timestamp")})
    one_pass = {r["asin"]: (r["product_title"], r["n_seen"]) for r in latest_by_key(df).collect()}
    assert one_pass == {"A": ("new", 3), "B": ("tie-a", 2)}
    first = latest_by_key(df.where("run_id = 3"))
    second = latest_by_key(first.unionByName(latest_by_key(df.where("run_id <> 3"))))
    assert {r["asin"]: (r["product_title"], r["n_seen"]) for r in second.collect()} == one_pass


def test_global_row_number_matches_a_sort(spark):
    from shelfprice.operators.ranking import row_number_global

    rows = [(f"t{i % 97}", (i * 7919) % 13) for i in range(2000)]
    df = spark.createDataFrame(rows, "t string, n int").dropDuplicates().repartition(5)
    ranked = row_number_global(df, [F.col("n").desc(), F.col("t").asc_nulls_last()]).collect()
    expected = sorted(((r["n"], r["t"]) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, len(expected) + 1))
    assert [(r["n"], r["t"]) for r in got] == expected


def test_union_batches_pads_and_aligns(spark):
    from shelfprice.operators.batches import union_batches

    a = spark.createDataFrame([(1, "x")], "id int, price string")
    b = spark.createDataFrame([(2, 3.5, True)], "id int, price double, extra boolean")
    c = spark.createDataFrame([(1, "x")], "id int, price string")
    out = union_batches([a, b, c])
    assert out.schema["price"].dataType.simpleString() == "string"
    rows = sorted((r["id"], r["price"], r["extra"]) for r in out.collect())
    assert rows == [(1, "x", None), (1, "x", None), (2, "3.5", True)]


def test_heavy_hitter_guarantees_on_listings(spark, sf001):
    from shelfprice.plans.profiling import approx_title_heavy_hitters

    raw = spark.read.parquet(f"{sf001}/raw_listings.parquet")
    total = raw.count()
    exact = {r[0]: r[1] for r in raw.groupBy("product_title").count().collect() if r[0] is not None}
    got = {r["product_title"]: r["est_listings"] for r in approx_title_heavy_hitters(spark, sf001).collect()}
    assert {t for t, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[t] >= 0.005 * total for t in got)
    assert all(abs(got[t] - exact[t]) <= 0.001 * total for t in got)


def test_approx_distinct_products_per_run(spark, sf001):
    from shelfprice.plans.profiling import approx_distinct_asins

    raw = spark.read.parquet(f"{sf001}/raw_listings.parquet")
    exact = {r[0]: (r[1], r[2]) for r in raw.groupBy("run_id").agg(F.count(F.lit(1)), F.count_distinct("asin")).collect()}
    for r in approx_distinct_asins(spark, sf001).collect():
        rows, distinct = exact[r["run_id"]]
        assert r["rows"] == rows
        assert abs(r["approx_products"] - distinct) <= 0.05 * distinct


def test_exact_medians_equal_spark_median(spark):
    import random

    from shelfprice.operators.quantiles import exact_medians

    rng = random.Random(7)
    cases = {
        "ties": [float(rng.randint(1, 5)) for _ in range(1001)],
        "even": [round(rng.uniform(1, 300), 2) for _ in range(2000)],
        "skewed": [1.5] * 700 + [round(rng.lognormvariate(3, 1), 2) for _ in range(333)],
        "single": [42.0] + [None] * 5,
        "empty": [None] * 6,
    }
    width = max(len(v) for v in cases.values())
    rows = [tuple(v[i] if i < len(v) else None for v in cases.values()) for i in range(width)]
    df = spark.createDataFrame(rows, ", ".join(f"{k} double" for k in cases)).repartition(4)
    got = exact_medians(df, list(cases))
    want = df.agg(*[F.median(k).alias(k) for k in cases]).first()
    for k in cases:
        assert got[k] == want[k], k


def test_spread_only_touches_inputs_with_few_splits(spark):
    from shelfprice.operators.parallelism import spread

    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(1000).repartition(cores * 2)
    assert spread(wide) is wide
    narrow = spark.range(1000).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores


def test_current_table_replaces_a_run_that_is_applied_again(spark, tmp_path):
    from shelfprice.operators.upsert import CurrentTable

    schema = ("asin string, product_title string, fetched_at string, landed_at string, "
              "search_term string, product_url string, run_id bigint")
    rows = [("A", "first", "2025-01-01 00:00:00", "2025-01-01 00:00:00", "x", "u", 1),
            ("A", "second", "2025-01-08 00:00:00", "2025-01-08 00:00:00", "x", "u", 2)]
    late = [("B", "late", "2025-01-01 00:00:00", "2025-01-20 00:00:00", "x", "u", 1)]

    def frame(found):
        return spark.createDataFrame(found, schema).withColumns(
            {"fetched_at": F.col("fetched_at").cast("timestamp"), "landed_at": F.col("landed_at").cast("timestamp")})

    table = CurrentTable(spark, f"file://{tmp_path}/current")
    assert table.read() is None
    table.upsert(frame(rows[1:]))
    table.upsert(frame(rows[:1]))
    once = [tuple(r) for r in table.read().collect()]
    table.upsert(frame(rows))
    assert [tuple(r) for r in table.read().collect()] == once
    assert once[0][1] == "second" and once[0][-1] == 2
    got = {r.asin: (r.product_title, r.n_seen) for r in table.upsert(frame(rows[:1] + late)).collect()}
    assert got == {"A": ("second", 2), "B": ("late", 1)}
    (next((tmp_path / "current").glob("part=2/*.parquet"))).write_bytes(b"not a table")
    with pytest.raises(Exception):
        table.read().collect()


def test_distinct_count_of_no_rows_is_zero(spark):
    from shelfprice.operators.profiling import distinct_count_with_null

    rows = spark.createDataFrame([("a",), (None,), ("a",)], "t string")
    assert [d.agg(distinct_count_with_null(F.col("t"))).first()[0] for d in (rows, rows.limit(0))] == [2, 0]


def test_grouped_quantiles_equal_spark_percentile(spark):
    import random

    from shelfprice.operators.quantiles import grouped_exact_quantiles

    rng = random.Random(11)
    rows = ([("big", round(rng.uniform(1, 50), 2)) for _ in range(3001)] + [("ties", 2.0)] * 40
            + [("ties", 3.0)] * 13 + [("one", 9.5), ("nulls", None)] + [("big", None)] * 5)
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    qs = [0.25, 0.5, 0.75]
    got = grouped_exact_quantiles(df, "g", "v", qs)
    want = {r["g"]: r for r in df.groupBy("g").agg(*[F.percentile("v", q).alias(f"q{i}") for i, q in enumerate(qs)]).collect()}
    for g, r in want.items():
        for i, q in enumerate(qs):
            assert got[(g, q)] == r[f"q{i}"], (g, q)


def test_uniqueness_ratio_of_empty_table_is_null(spark):
    empty = spark.createDataFrame([], "asin string")
    row = prof.uniqueness_ratio(empty, "asin").first()
    assert (row["rows"], row["distinct"], row["ratio"]) == (0, 0, None)
    row = prof.uniqueness_ratio(spark.createDataFrame([("a",), ("a",), (None,)], "asin string"), "asin").first()
    assert (row["rows"], row["distinct"]) == (3, 2) and abs(row["ratio"] - 2 / 3) < 1e-12


def test_large_tables_are_dealt_evenly_by_rows(spark):
    from shelfprice.operators.parallelism import in_even_parts

    df = spark.range(20000).selectExpr("id", "id % 7 as kind").coalesce(1)
    dealt = in_even_parts(df, 20000, rows_per_task=1000)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 20 and max(sizes) < 1300
    assert in_even_parts(df, 20000) is df


def test_tasks_of_a_large_table_get_at_most_a_quarter_of_a_million_rows(spark):
    from shelfprice.operators.parallelism import in_even_parts

    cores = spark.sparkContext.defaultParallelism
    dealt = in_even_parts(spark.range(10), 250_000 * cores + 1)
    assert dealt.rdd.getNumPartitions() == cores + 1
