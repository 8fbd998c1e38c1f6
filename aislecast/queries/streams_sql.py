"""DuckDB reference queries for :mod:`aislecast.queries.streams` after the full feed is processed."""

from aislecast.queries.shared_sql import (
    SALES_FEATURES,
    SERIES_WINDOW,
    expand_levels_sql,
    with_shared_ctes,
)

CURRENT_SALES = with_shared_ctes("""
    SELECT item_store, date, d, wm_yr_wk, units, report_id, n_reports FROM winners
""")

QUARANTINED_REPORTS = """
SELECT DISTINCT report_id,
       CASE WHEN item_id IS NULL OR store_id IS NULL THEN 'missing_id'
            WHEN d IS NULL THEN 'unknown_date'
            WHEN units IS NULL THEN 'null_units'
            WHEN units < 0 THEN 'negative_units' END AS reason,
       item_id, store_id, date, units, note
FROM sales_feed LEFT JOIN calendar USING (date) WHERE reason IS NOT NULL
"""

REPORTED_TOTALS = with_shared_ctes(f"""
    SELECT level, member, date, sum(units)::BIGINT AS units, count(*) AS n_series
    FROM {expand_levels_sql("winners", 5)} GROUP BY ALL
""")

REPORTED_ERROR_COSTS = with_shared_ctes("""
    SELECT run_name, store_id, date, count(*) AS n_series, sum(sold)::BIGINT AS actual_units,
           sum(forecast) AS forecast_units,
           sum(sell_price * (0.25 * greatest(forecast - sold, 0) + greatest(sold - forecast, 0)))
               AS error_cost
    FROM priced JOIN (SELECT item_store, date, units AS sold FROM winners) USING (item_store, date)
    WHERE forecast IS NOT NULL GROUP BY ALL
""")

BIAS_SIGNALS = with_shared_ctes("""
    WITH signals AS (
        SELECT run_name, item_store, date,
               coalesce(sum(units - forecast) OVER so_far
                   / nullif(sqrt(sum((units - forecast) ^ 2) OVER so_far), 0), 0) AS tracking
        FROM runs JOIN winners USING (item_store, date) WHERE forecast IS NOT NULL
        WINDOW so_far AS (PARTITION BY run_name, item_store ORDER BY date)
    )
    SELECT run_name, item_store, count(*)::INT AS n_days, arg_max(tracking, date) AS signal,
           min(date) FILTER (abs(tracking) > 3) AS first_alert_date
    FROM signals GROUP BY ALL
""")

NEXT_DAY_FEATURES = with_shared_ctes(f"""
    WITH spans AS (
        SELECT item_store, max(date) + 1 AS next_date,
               unnest(generate_series(min(date), max(date) + 1, INTERVAL 1 DAY))::DATE AS date
        FROM winners GROUP BY item_store
    ),
    dense AS (
        SELECT item_store, next_date, date, coalesce(units, 0) AS units
        FROM spans LEFT JOIN winners USING (item_store, date)
    )
    SELECT item_store, next_date, {SALES_FEATURES} FROM dense {SERIES_WINDOW}
    QUALIFY date = next_date
""")

REPORT_DELAYS = """
SELECT store_id, date, count(*) AS n_reports, count(DISTINCT item_id) AS n_items,
       count(*) FILTER (reported_at::DATE - date > 1) AS late_reports,
       max(reported_at::DATE - date)::INT AS max_delay_days
FROM (SELECT DISTINCT * FROM sales_feed) SEMI JOIN calendar USING (date)
WHERE store_id IS NOT NULL GROUP BY ALL
"""
