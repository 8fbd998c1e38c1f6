"""DuckDB reference queries for the exact results of :mod:`aislecast.queries.finance`."""

from aislecast.queries.shared_sql import expand_levels_sql, with_shared_ctes

PRICED_FORECASTS = with_shared_ctes("""
    SELECT run_name, item_store, date, forecast, units, sell_price, expected_revenue, error_cost
    FROM priced
""")

SUMMARY_METRICS = """
    SELECT run_name, count(DISTINCT date)::INT AS forecast_horizon_days,
           round_even(coalesce(sum(forecast), 0), 0)::BIGINT AS expected_units,
           round_even(round(coalesce(sum(priced.expected_revenue), 0) * 100, 6), 0) / 100
               AS expected_revenue,
           round_even(round(coalesce(sum(error_cost), 0) * 100, 6), 0) / 100 AS forecast_error_cost,
           round_even(
               100 * coalesce(sum(error_cost), 0) / nullif(sum(priced.expected_revenue), 0), 2
           ) AS error_cost_pct_of_revenue
    FROM priced GROUP BY run_name
"""

EXECUTIVE_SUMMARY = with_shared_ctes(SUMMARY_METRICS)

COSTS_BY_LEVEL = with_shared_ctes(f"""
    SELECT run_name, level, member, sum(forecast * sell_price) AS expected_revenue,
           sum(0.25 * sell_price * greatest(forecast - units, 0)) AS overstock_cost,
           sum(sell_price * greatest(units - forecast, 0)) AS stockout_cost,
           100 * sum(error_cost) / nullif(sum(forecast * sell_price), 0) AS cost_pct_of_revenue
    FROM {expand_levels_sql("matched", 5)} GROUP BY ALL
""")

COSTLIEST_SERIES = with_shared_ctes("""
    SELECT run_name, store_id, row_number() OVER (own ORDER BY cost DESC, item_id)::INT AS position,
           item_id, cost AS error_cost, cost / sum(cost) OVER own AS share_of_store
    FROM (
        SELECT run_name, store_id, item_id, round_even(sum(error_cost), 6) AS cost
        FROM matched GROUP BY ALL HAVING cost > 0
    ) WINDOW own AS (PARTITION BY run_name, store_id)
    QUALIFY position <= 10
""")

ORDER_QUANTITIES = with_shared_ctes("""
    WITH marked AS (
        SELECT *, (isodow(date) - 1)::INT AS dow,
               days_left >= 28 AND max(units) OVER (PARTITION BY item_store ORDER BY day) > 0
                   AS is_past
        FROM days
    ),
    stock AS (
        SELECT item_store, dow, count(*) FILTER (is_past)::INT AS n_days,
               coalesce((list(units ORDER BY units) FILTER (is_past))[(4 * n_days + 4) // 5], 0)
                   AS quantity
        FROM marked GROUP BY item_store, dow
    )
    SELECT item_store, dow, n_days, quantity,
           sum(greatest(units - quantity, 0))::BIGINT AS units_short,
           sum(greatest(quantity - units, 0))::BIGINT AS units_over
    FROM stock JOIN marked USING (item_store, dow) WHERE days_left < 28 GROUP BY ALL
""")

WEEKLY_ACTUALS = with_shared_ctes(f"""
    SELECT level, member, wm_yr_wk, min(date) AS week_start, count(DISTINCT date)::INT AS n_days,
           sum(units)::BIGINT AS units, sum(units * coalesce(sell_price, 0)) AS revenue
    FROM {expand_levels_sql("days", 9)} GROUP BY ALL
""")

REVENUE_CLASSES = with_shared_ctes("""
    SELECT *, row_number() OVER ranking AS position,
           (sum(revenue_cents) OVER ranking - revenue_cents)
               / nullif(sum(revenue_cents) OVER (), 0) AS share_before,
           CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B'
                ELSE 'C' END AS revenue_class
    FROM (
        SELECT item_store,
               sum(units * round(coalesce(sell_price, 0) * 100)::BIGINT)::BIGINT AS revenue_cents
        FROM days GROUP BY ALL
    ) WINDOW ranking AS (ORDER BY revenue_cents DESC, item_store)
""")
