"""DuckDB reference queries for the :mod:`aislecast.queries.runs` jobs that need no trained model."""

from aislecast.queries.finance_sql import SUMMARY_METRICS
from aislecast.queries.shared_sql import expand_levels_sql, with_shared_ctes

BASELINE_PLAN = with_shared_ctes(f"""
    WITH holdout AS (
        SELECT *, coalesce(sell_price, 0) AS price,
               lag(units, 28) OVER (PARTITION BY item_store ORDER BY day)::DOUBLE AS naive
        FROM days QUALIFY days_left < 28
    )
    SELECT level, member, date, sum(units)::BIGINT AS units, sum(naive) AS forecast,
           sum(naive * price) AS expected_revenue,
           sum(price * (0.25 * greatest(naive - units, 0) + greatest(units - naive, 0)))
               AS error_cost
    FROM {expand_levels_sql("holdout", 6)} GROUP BY ALL
""")

PUBLISHING_OUTCOMES = with_shared_ctes(f"""
    WITH sums AS (
        SELECT run_name, level, date, count(DISTINCT member) AS n_members,
               coalesce(sum(forecast), 0) AS amount
        FROM {expand_levels_sql("runs", 6)} GROUP BY ALL
    ),
    expected AS (
        SELECT run_name, date, amount AS total,
               unnest(['state_id', 'store_id', 'cat_id', 'dept_id', 'item_store']) AS level
        FROM sums WHERE sums.level = 'total'
    ),
    verdicts AS (
        SELECT run_name, count(DISTINCT level) FILTER (
                   amount IS NULL OR abs(amount - total) > 1e-6 + 1e-12 * abs(total)
               )::INT AS incoherent_levels, incoherent_levels = 0 AS published
        FROM expected LEFT JOIN sums USING (run_name, level, date) GROUP BY run_name
    ),
    figures AS (
        SELECT run_name, true AS published,
               (SELECT sum(n_members) FROM sums WHERE run_name = priced.run_name)::BIGINT
                   AS level_rows,
               coalesce(sum(forecast), 0) AS expected_units,
               coalesce(sum(expected_revenue), 0) AS expected_revenue,
               coalesce(sum(error_cost), 0) AS error_cost,
               (SELECT avg(rmsse) FROM scores WHERE run_name = priced.run_name) AS mean_rmsse
        FROM priced GROUP BY run_name
    )
    FROM verdicts LEFT JOIN figures USING (run_name, published)
""")

DIGEST_ENTRIES = with_shared_ctes(f"""
    SELECT run_name, 'summary' AS section, entry, amount
    FROM (SELECT run_name, COLUMNS(* EXCLUDE (run_name))::DOUBLE FROM ({SUMMARY_METRICS}))
    UNPIVOT INCLUDE NULLS (amount FOR entry IN (
        forecast_horizon_days, expected_units, expected_revenue, forecast_error_cost,
        error_cost_pct_of_revenue
    ))
    UNION ALL
    SELECT run_name, 'mean_rmsse', 'mean_rmsse', round_even(avg(rmsse), 3)
    FROM (SELECT DISTINCT run_name FROM runs) LEFT JOIN scores USING (run_name) GROUP BY run_name
    UNION ALL
    SELECT run_name, 'forecast_by_state', state_id, round_even(coalesce(sum(forecast), 0), 0)
    FROM runs WHERE state_id IS NOT NULL GROUP BY run_name, state_id
    UNION ALL
    SELECT run_name, 'forecast_by_category', cat_id, round_even(coalesce(sum(forecast), 0), 0)
    FROM runs WHERE cat_id IS NOT NULL GROUP BY run_name, cat_id
    UNION ALL
    SELECT run_name, 'total_daily', strftime(date, '%Y-%m-%d'), coalesce(sum(forecast), 0)
    FROM runs GROUP BY run_name, date
""")
