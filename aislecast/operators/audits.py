"""Data quality audits for issues that pass validation but would distort a plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from aislecast.functions.arrays import array_integer_sum
from aislecast.functions.keys import series_key
from aislecast.functions.measures import total
from aislecast.operators.history import History
from aislecast.schema import SERIES_KEY

# Parent-child relationships in the hierarchy, as (name, child column, parent column).
HIERARCHY_LINKS = (
    ("item_dept", "item_id", "dept_id"),
    ("dept_cat", "dept_id", "cat_id"),
    ("store_state", "store_id", "state_id"),
)


def audit_prices(history: History, prices: DataFrame) -> DataFrame:
    """Count duplicate, conflicting and orphan price keys, and unpriced sales weeks, per store."""
    key_stats = prices.groupBy(series_key(), "store_id", "wm_yr_wk").agg(
        count("*").alias("n_rows"),
        F.min("sell_price").alias("lowest"),
        F.max("sell_price").alias("highest"),
    )
    week = col("wm_yr_wk")
    is_priced = col("highest").isNotNull() & week.between(
        history.weeks[0], history.weeks[-1]
    )
    series_price_stats = key_stats.groupBy(SERIES_KEY, "store_id").agg(
        F.sum("n_rows").alias("price_rows"),
        count("*").alias("n_keys"),
        count_if(col("n_rows") > 1).alias("repeated_keys"),
        count_if(col("lowest") < col("highest")).alias("conflicting_keys"),
        collect_list(when(is_priced, week)).alias("priced"),
    )
    series = history.series.select(SERIES_KEY, "store_id", "units").hint("merge")
    unpriced_weeks = F.filter(
        history.week_totals(),
        lambda week_total: (week_total["units"] > 0)
        & ~coalesce(array_contains("priced", week_total["wm_yr_wk"]), lit(False)),
    )
    return (
        series.join(series_price_stats, [SERIES_KEY, "store_id"], "full")
        .withColumn("unpriced", unpriced_weeks["units"])
        .groupBy("store_id")
        .agg(
            total("price_rows").alias("price_rows"),
            total("repeated_keys").alias("repeated_keys"),
            total("conflicting_keys").alias("conflicting_keys"),
            total(when(col("units").isNull(), col("n_keys"))).alias("orphan_keys"),
            total(size("unpriced")).alias("unpriced_keys"),
            total(array_integer_sum(col("unpriced"))).alias("unpriced_units"),
        )
    )


def audit_hierarchy(reports: DataFrame) -> DataFrame:
    """Return the items, departments and stores reported with a null parent or multiple parents."""
    id_columns = dict.fromkeys(
        name for _, *columns in HIERARCHY_LINKS for name in columns
    )
    links = [
        struct(
            lit(link).alias("link"),
            col(child_col).alias("child"),
            col(parent_col).alias("parent"),
        )
        for link, child_col, parent_col in HIERARCHY_LINKS
    ]
    parent = col("parent")
    n_reports = col("count")
    most_frequent_parent = F.min(when(parent.isNotNull(), struct(-n_reports, parent)))
    return (
        reports.select("report_id", *id_columns)
        .distinct()
        .select(inline(array(*links)))
        .filter(col("child").isNotNull())
        .groupBy("link", "child", "parent")
        .count()
        .groupBy("link", "child")
        .agg(
            F.sum(n_reports).alias("n_reports"),
            count(parent).alias("n_parents"),
            total(when(parent.isNull(), n_reports)).alias("null_parent_reports"),
            most_frequent_parent["parent"].alias("main_parent"),
        )
        .filter((col("null_parent_reports") > 0) | (col("n_parents") > 1))
    )
