"""Reports over the warehouse's sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.sources.tables import read_table

SALES_REPORT_SQL = """
WITH s AS (SELECT r_name AS region, n_name AS nation, CAST(year(o_orderdate) AS INT) AS year, o_custkey,
                  CASE WHEN isfinite(l_extendedprice) AND isfinite(l_discount)
                       THEN CAST(l_extendedprice AS DECIMAL(16,2)) * (1 - CAST(l_discount AS DECIMAL(10,2))) ELSE 0 END AS revenue
           FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
           LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey)
SELECT CASE grouping(region, nation, year) WHEN 0 THEN 'year' WHEN 1 THEN 'nation' WHEN 3 THEN 'region' ELSE 'total' END AS level,
       region, nation, year, count(*) AS lines, count(DISTINCT o_custkey) AS buyers, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue
FROM s GROUP BY ROLLUP (region, nation, year)
"""


def sales_report(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Order lines, buyers and revenue by customer region, nation and order year, with subtotals (``level``).

    Prices and discounts count in whole cents and per cents; a line that lacks one, or holds one that is not finite,
    adds no revenue. Lines without a known order, customer or nation stay, under null. No lines give no rows.

    Lines are summed up by order and then by buyer and year before each join, so neither a large order nor a
    large buyer is ever one task's work. A buyer lives in one nation: marking the first of a buyer's years
    counts each buyer once at the levels above, without a distinct count over all lines.
    """
    cents = F.expr("try_cast(l_extendedprice AS decimal(24,2)) * (1 - try_cast(l_discount AS decimal(12,2)))")
    sums = [F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")]
    by_order = lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce(cents, F.lit(0))).alias("revenue"))
    by_buyer = by_order.join(orders.select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("year")), "o_orderkey", "left").groupBy(
        F.col("o_custkey").alias("c_custkey"), "year").agg(*sums)
    buyer = F.col("c_custkey").isNotNull()
    first = F.row_number().over(Window.partitionBy("c_custkey").orderBy("year")) == 1
    places = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left").select(
        F.col("n_nationkey").alias("c_nationkey"), F.col("r_name").alias("region"), F.col("n_name").alias("nation"))
    by_year = (by_buyer.withColumn("_first", first).join(customer.select("c_custkey", "c_nationkey"), "c_custkey", "left")
               .join(places, "c_nationkey", "left").groupBy("region", "nation", "year")
               .agg(*sums, F.count_if(buyer).alias("in_year"), F.count_if(buyer & F.col("_first")).alias("new")))
    level = F.grouping_id()
    return by_year.rollup("region", "nation", "year").agg(
        F.when(level == 0, "year").when(level == 1, "nation").when(level == 3, "region").otherwise("total").alias("level"),
        *sums, F.when(level == 0, F.sum("in_year")).otherwise(F.sum("new")).alias("buyers")
    ).select("level", "region", "nation", "year", "lines", "buyers", F.col("revenue").cast("decimal(38,4)").alias("revenue"))


def warehouse_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and buyers of the whole warehouse by region, nation and year."""
    return sales_report(*[read_table(spark, tables_dir, t) for t in ("lineitem", "orders", "customer", "nation", "region")])
