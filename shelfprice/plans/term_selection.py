"""Which search terms the weekly ingest needs so that no product is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.session import shared_dir
from shelfprice.sources.tables import raw_listings

CANDIDATES = 12  # terms compared on the driver at a time; they divide the products into at most 4,096 groups


def rank_terms(hits: DataFrame, term: str = "search_term", product: str = "asin") -> DataFrame:
    """Terms in the order in which each adds most products that none before it has; equal terms by binary order.

    Products found by exactly the same terms are counted together. A round takes the terms that
    lead by open products and groups these by which of the leaders find them. That settles
    every pick among the leaders until a term outside could come next, since a term's
    open products only become fewer. So one round usually picks several terms, and what
    reaches the driver does not grow with the products.
    """
    spark = hits.sparkSession
    shared_dir(spark)
    found = hits.groupBy(product).agg(F.sort_array(F.collect_set(term)).alias("terms"))
    groups = found.groupBy("terms").agg(F.count(F.lit(1)).alias("products")).where(F.size("terms") > 0).checkpoint()
    covers = {r["term"]: r["n"] for r in _open_by_term(groups).collect()}
    total = groups.agg(F.coalesce(F.sum("products"), F.lit(0))).first()[0]
    picked, covered, rows = [], 0, []
    while covered < total:
        left = groups.where(~F.arrays_overlap("terms", F.lit(picked))) if picked else groups
        leaders = _open_by_term(left).orderBy(F.desc("n"), "term").limit(CANDIDATES + 1).collect()
        outside = [_order(r["n"], r["term"]) for r in leaders[CANDIDATES:]]
        names = [r["term"] for r in leaders[:CANDIDATES]]
        shared = left.groupBy(F.array_intersect("terms", F.lit(names)).alias("by")).agg(F.sum("products").alias("n"))
        held = [(set(r["by"]), r["n"]) for r in shared.collect() if r["by"]]
        while held:
            new = {t: sum(n for by, n in held if t in by) for t in {t for by, _ in held for t in by}}
            best = min(new, key=lambda t: _order(new[t], t))
            if outside and _order(new[best], best) > outside[0]:
                break
            covered += new[best]
            picked.append(best)
            rows.append((len(picked), best, covers[best], new[best], covered / total))
            held = [(by, n) for by, n in held if best not in by]
    return spark.createDataFrame(rows, "rank int, search_term string, products long, new_products long, covered_share double")


def _order(products: int, term: str) -> tuple[int, bytes]:
    return -products, term.encode("utf-8", "surrogatepass")


def _open_by_term(groups: DataFrame) -> DataFrame:
    return groups.select(F.explode("terms").alias("term"), "products").groupBy("term").agg(F.sum("products").alias("n"))


def select_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Search terms ranked by the products that each one adds to the listings."""
    return rank_terms(raw_listings(spark, folder).select("search_term", "asin"))
