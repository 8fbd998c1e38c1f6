"""Common table expressions that the SQL versions of the jobs start from.

The SQL works on plain long tables, with no regard for scale, so that it is an independent check.
"""

_SHARED_CTES = """
cells AS (
    SELECT item_id || '__' || store_id AS item_store, item_id, dept_id, cat_id, store_id, state_id,
           d, substr(d, 3)::INT AS day, units, date, wm_yr_wk
    FROM (UNPIVOT sales_wide ON COLUMNS('^d_') INTO NAME d VALUE units)
    LEFT JOIN calendar USING (d)
),
series AS (
    SELECT item_id || '__' || store_id AS item_store, item_id, dept_id, cat_id, store_id, state_id
    FROM sales_wide
),
top_prices AS (
    SELECT store_id, item_id, wm_yr_wk, max(sell_price) AS listed_price
    FROM sell_prices GROUP BY ALL
),
days AS (
    SELECT *, max(day) OVER () - day AS days_left,
           last_value(listed_price IGNORE NULLS)
               OVER (PARTITION BY item_store ORDER BY day) AS sell_price
    FROM cells LEFT JOIN top_prices USING (store_id, item_id, wm_yr_wk)
),
scales AS (
    SELECT item_store, avg(change * change) AS scale
    FROM (
        SELECT item_store,
               units::DOUBLE - lag(units) OVER (PARTITION BY item_store ORDER BY day) AS change
        FROM days WHERE day >= 29 AND days_left >= 28
    ) GROUP BY ALL
),
runs AS (SELECT DISTINCT * FROM base_forecasts),
priced AS (
    SELECT *, forecast * sell_price AS expected_revenue,
           sell_price * CASE WHEN forecast > units THEN 0.25 * (forecast - units)
                             ELSE units - forecast END AS error_cost
    FROM (
        SELECT runs.*, units, days_left,
               coalesce(last_value(listed_price IGNORE NULLS)
                   OVER (PARTITION BY run_name, item_store ORDER BY date), 0) AS sell_price
        FROM runs
        LEFT JOIN top_prices USING (store_id, item_id, wm_yr_wk)
        LEFT JOIN (SELECT item_store, date, units, days_left FROM days) USING (item_store, date)
    )
),
matched AS (
    SELECT series.*, run_name, date, days_left, forecast, units, sell_price, expected_revenue,
           error_cost
    FROM priced JOIN series USING (item_store)
    WHERE forecast IS NOT NULL AND units IS NOT NULL
),
scores AS (
    SELECT run_name, item_store, count(*) AS n_days, scale,
           CASE WHEN count(forecast) = count(*)
                THEN sqrt(avg((units - forecast) ^ 2) / nullif(scale, 0)) END AS rmsse
    FROM priced JOIN scales USING (item_store)
    WHERE days_left < 28 GROUP BY run_name, item_store, scale
),
valid AS (
    SELECT DISTINCT item_id || '__' || store_id AS item_store, sales_feed.*, d, wm_yr_wk
    FROM sales_feed JOIN calendar USING (date)
    WHERE item_id IS NOT NULL AND store_id IS NOT NULL AND units >= 0
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY item_store, date) AS n_reports FROM valid
    QUALIFY row_number()
        OVER (PARTITION BY item_store, date ORDER BY reported_at DESC, report_id DESC) = 1
),
plans AS (SELECT DISTINCT * FROM level_plans)
"""

_MEMBER_EXPRS = {
    "total": "'all'",
    "state_id": "state_id",
    "store_id": "store_id",
    "cat_id": "cat_id",
    "dept_id": "dept_id",
    "item_store": "item_store",
    "state_cat": "state_id || '__' || cat_id",
    "store_dept": "store_id || '__' || dept_id",
    "item_id": "item_id",
}

SALES_FEATURES = """
    lag(units, 7) OVER series_days::DOUBLE AS lag_7,
    lag(units, 14) OVER series_days::DOUBLE AS lag_14,
    lag(units, 28) OVER series_days::DOUBLE AS lag_28,
    avg(units) OVER (series_days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_mean_7,
    stddev_samp(units) OVER (series_days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_std_7,
    avg(units) OVER (series_days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll_mean_28,
    stddev_samp(units) OVER (series_days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll_std_28
"""
SERIES_WINDOW = "WINDOW series_days AS (PARTITION BY item_store ORDER BY date)"


def with_shared_ctes(query: str) -> str:
    """``query`` with the shared table expressions in scope."""
    return f"WITH {_SHARED_CTES} SELECT * FROM ({query})"


def expand_levels_sql(table: str, n_levels: int) -> str:
    """The rows of ``table`` with ``level`` and ``member``, for the first ``n_levels`` levels."""
    parts = [
        f"SELECT *, '{level}' AS level, {member} AS member FROM {table} WHERE member IS NOT NULL"
        for level, member in list(_MEMBER_EXPRS.items())[:n_levels]
    ]
    return f"({' UNION ALL '.join(parts)})"
