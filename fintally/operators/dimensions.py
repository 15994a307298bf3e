"""Dimension maintenance: new members, attribute updates, name-to-id resolution."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, functions as F

from fintally.functions.amounts import int_style
from fintally.functions.text import strip_ws
from fintally.session import new_run_dir

# monotonically_increasing_id holds the place within a partition in its lower bits.
PLACE_BITS = 33


def consecutive_ids(spark: SparkSession, df: DataFrame, order_col: str, start: DataFrame,
                    id_col: str) -> DataFrame:
    """Number the rows of ``df`` 1, 2, ... by ``order_col`` and add ``start``'s single value.

    The rows are sorted by ranges and stored with their place within their partition,
    so that the places stay as they are when a task runs again. The number of rows in
    the partitions before gives each partition its first number; no single task sees
    every row. ``start`` is a one-row DataFrame holding column ``base``.
    """
    path = new_run_dir(spark, "numbering")
    df.orderBy(order_col).withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = (spark.read.parquet(path)
              .withColumns({"_part": F.shiftright("_place", PLACE_BITS),
                            "_place": F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))}))
    sizes = placed.groupBy("_part").count().orderBy("_part").collect()  # one row for each partition
    before = [0, *accumulate(row["count"] for row in sizes)]
    firsts = spark.createDataFrame([(row["_part"], n) for row, n in zip(sizes, before)], "_part bigint, _before bigint")
    base = start.select(F.col("base").cast("bigint")).scalar()
    return (placed.join(firsts, "_part").withColumn(id_col, base + F.col("_before") + F.col("_place") + 1)
            .select(*df.columns, id_col))


def new_dimension_members(spark: SparkSession, incoming: DataFrame, chart: DataFrame) -> DataFrame:
    """Account names the chart lacks, with fresh ids after the chart's largest id.

    ``incoming`` has ``workbook``, ``row_no``, ``account_name`` and
    ``category_name`` (as read from the sheets). Names are compared after
    trimming surrounding white space, case-sensitively. Ids follow the names in
    code-point order; the category is the chart category named by the name's
    first occurrence (lowest workbook, then row), NULL when none matches.
    """
    names = incoming.select("workbook", "row_no", strip_ws(F.col("account_name")).alias("account_name"),
                            strip_ws(F.col("category_name")).alias("_category"))
    new = names.join(chart.select("account_name"), "account_name", "left_anti")
    first = (new.groupBy("account_name")
             .agg(F.min_by("_category", F.struct("workbook", "row_no")).alias("_category")))
    categories = (chart.groupBy(F.col("category_name").alias("_category"))
                  .agg(F.min("category_id").alias("category_id")))
    typed = first.join(categories, "_category", "left").select("account_name", "category_id")
    start = chart.agg(F.coalesce(F.max("account_id"), F.lit(0)).alias("base"))
    return consecutive_ids(spark, typed, "account_name", start, "account_id").select(
        "account_id", "account_name", "category_id")


def update_dimension(dim: DataFrame, sheet: DataFrame) -> DataFrame:
    """Overwrite shares and report currency of listed tickers; the last sheet row wins.

    ``sheet`` has ``row_no``, ``ticker``, ``shares_text`` and ``currency_text``.
    A blank field sets NULL (it is not a "keep"); tickers missing from the sheet
    keep their values; tickers missing from ``dim`` are ignored.
    """
    last = (sheet.groupBy("ticker")
            .agg(F.max_by(F.struct("shares_text", "currency_text"), "row_no").alias("_s")))
    shares = F.when(F.col("_s.shares_text") != "", int_style(F.col("_s.shares_text")))
    currency = F.when(F.col("_s.currency_text") != "", F.col("_s.currency_text"))
    listed = F.col("_s").isNotNull()
    return (dim.join(last, "ticker", "left")
            .select("stock_id", "ticker",
                    F.when(listed, shares).otherwise(F.col("shares")).alias("shares"),
                    F.when(listed, currency).otherwise(F.col("report_currency")).alias("report_currency")))


def resolve_keys(rows: DataFrame, dim: DataFrame, name_col: str = "account_name",
                 id_col: str = "account_id", dim_name: str = "account_name") -> DataFrame:
    """Replace names by dimension ids; unknown names get a NULL id and status ``reject``.

    Names are trimmed of surrounding white space and compared case-sensitively.
    """
    ids = dim.groupBy(F.col(dim_name).alias("_name")).agg(F.min(id_col).alias(id_col))
    joined = rows.withColumn("_name", strip_ws(F.col(name_col))).join(ids, "_name", "left")
    return (joined.drop("_name")
            .withColumn("status", F.when(F.col(id_col).isNotNull(), "ok").otherwise("reject")))
