"""Product revenue: top lines per category, sums, sorted listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import aggregates, ranking
from clicklens.operators.timelines import running_sum
from clicklens.sinks.catalog import append_to_table, reset_table, save_table
from clicklens.tables import read_table

REVENUE_COLUMNS = "product STRING, category STRING, revenue BIGINT"


def top_sellers(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest revenue lines per category, lines not summed.

    Ties by product; one product may hold several places.
    """
    valid = lines.where(F.col("category").isNotNull() & F.col("revenue").isNotNull())
    top = ranking.top_n_per_group(valid, ["category"],
                                  [F.desc("revenue"), F.asc("product")], n)
    return top.select("category", F.col("rank").cast("int"), "product", "revenue")


# The ranking as SQL over the catalog table; ``{lines}`` is bound to a
# DataFrame and ``:n`` to a named parameter, so no value is spliced into text.
TOP_SELLERS_QUERY = """
SELECT category, CAST(rank AS INT) AS rank, product, revenue FROM (
  SELECT product, category, revenue,
         row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product) AS rank
  FROM {lines}
  WHERE category IS NOT NULL AND revenue IS NOT NULL
) WHERE rank <= :n
"""


def top_sellers_sql(spark: SparkSession, lines: DataFrame, n: int = 3) -> DataFrame:
    """``top_sellers`` written as parameterised Spark SQL (same plan)."""
    return spark.sql(TOP_SELLERS_QUERY, args={"n": n}, lines=lines)


def top_sellers_per_category_job(spark: SparkSession, folder: str,
                                 lines_table: str = "revenue_lines",
                                 result_table: str = "top_sellers_per_category",
                                 n: int = 3) -> DataFrame:
    """Recreate and load the revenue table, rank it in SQL, save the top lines."""
    reset_table(spark, lines_table, REVENUE_COLUMNS)
    append_to_table(read_table(spark, folder, "product_revenue")
                    .select("product", "category", "revenue"), lines_table)
    save_table(top_sellers_sql(spark, spark.table(lines_table), n), result_table)
    return spark.table(result_table)


def revenue_mainstays(lines: DataFrame, percent: int = 80) -> DataFrame:
    """Per category, the fewest products that bring in ``percent`` of its revenue.

    Only products with a positive sum can be among them. They are put in order by
    steps of about 4 % of revenue, and sums and ranks are carried on between the
    steps, so a category with very many products is spread over tasks.
    """
    products = (lines.where(F.col("category").isNotNull() & F.col("revenue").isNotNull())
                .groupBy("category", "product").agg(F.sum("revenue").alias("revenue"))
                .withColumn("one", F.lit(1)))
    step = -F.floor(16 * F.log2("revenue"))
    order = [F.desc("revenue"), F.asc("product")]
    summed = running_sum(products.where("revenue > 0"), "category", step, order, "revenue", "so_far")
    ranked = running_sum(summed, "category", step, order, "one", "rank")
    totals = products.groupBy("category").agg(F.sum("revenue").alias("total")).where("total > 0")
    # A product is kept if those before it stay under the share.
    under = 100 * (F.col("so_far") - F.col("revenue")) < percent * F.col("total")
    return ranked.join(totals, on="category").where(under).select(
        "category", F.col("rank").cast("int").alias("rank"), "product", "revenue",
        (F.col("so_far") / F.col("total")).alias("running_share"))


def revenue_mainstays_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_mainstays(read_table(spark, folder, "product_revenue"))


def revenue_per_product_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sum per product (partial sums per task, final sums after the shuffle)."""
    return aggregates.keyed_sum(read_table(spark, folder, "product_revenue"),
                                ["product"], "revenue")


def total_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "product_revenue")
    return lines.agg(F.sum("revenue").alias("total"))


def revenue_sort_keys():
    """Category ascending (nulls last), revenue descending (nulls last),
    then product ascending."""
    return [F.asc_nulls_last("category"), F.desc_nulls_last("revenue"),
            F.asc_nulls_last("product")]


def revenue_lines_sorted_job(spark: SparkSession, folder: str,
                             sort_keys=None) -> DataFrame:
    lines = read_table(spark, folder, "product_revenue")
    ranked = ranking.sorted_positions(lines, sort_keys or revenue_sort_keys())
    return ranked.select("position", "product", "category", "revenue")


TOP_SELLERS_PER_CATEGORY_SQL = """
SELECT category, CAST(rank AS INTEGER) AS rank, product, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product) AS rank
  FROM product_revenue WHERE category IS NOT NULL AND revenue IS NOT NULL
) WHERE rank <= 3
"""
REVENUE_PER_PRODUCT_SQL = """
SELECT product, CAST(sum(revenue) AS BIGINT) AS revenue FROM product_revenue GROUP BY product
"""
TOTAL_REVENUE_SQL = "SELECT CAST(sum(revenue) AS BIGINT) AS total FROM product_revenue"
REVENUE_LINES_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY category ASC NULLS LAST, revenue DESC NULLS LAST,
                                   product ASC NULLS LAST) AS position,
       product, category, revenue
FROM product_revenue
"""
REVENUE_MAINSTAYS_SQL = """
WITH p AS (
  SELECT category, product, CAST(sum(revenue) AS BIGINT) AS revenue FROM product_revenue
  WHERE category IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER w AS rank, sum(revenue) OVER w AS so_far,
         sum(revenue) OVER (PARTITION BY category) AS total
  FROM p WINDOW w AS (PARTITION BY category ORDER BY revenue DESC, product
                      ROWS UNBOUNDED PRECEDING)
), first_over AS (
  SELECT category, min(rank) AS last_rank FROM r WHERE total > 0 AND 100 * so_far >= 80 * total
  GROUP BY category
)
SELECT category, CAST(rank AS INTEGER) AS rank, product, revenue, so_far / total AS running_share
FROM r JOIN first_over USING (category) WHERE rank <= last_rank
"""
