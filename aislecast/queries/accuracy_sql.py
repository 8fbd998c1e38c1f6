"""DuckDB reference queries for the exact results of :mod:`aislecast.queries.accuracy`."""

from aislecast.queries.shared_sql import expand_levels_sql, with_shared_ctes

SERIES_SCALES = with_shared_ctes("FROM scales")

SERIES_SCORES = with_shared_ctes("FROM scores")

SCORECARD_SQL = with_shared_ctes(f"""
    WITH placed AS (FROM scores JOIN series USING (item_store))
    SELECT run_name, level, member, count(*) AS n_series, count(rmsse) AS n_scored,
           count(*) FILTER (rmsse < 1) AS n_below_one, round_even(avg(rmsse), 3) AS mean_rmsse
    FROM {expand_levels_sql("placed", 5)} GROUP BY ALL
""")

_MEMBER_SCORES = f"""
    WITH complete AS (
        SELECT run_name, item_store FROM matched WHERE days_left < 28
        GROUP BY ALL HAVING count(*) = 28
    ),
    run_days AS (
        SELECT * FROM complete JOIN days USING (item_store)
        LEFT JOIN (SELECT run_name, item_store, date, forecast FROM matched)
            USING (run_name, item_store, date)
    ),
    member_days AS (
        SELECT run_name, level, member, day, days_left, count(*) AS n, sum(units)::DOUBLE AS sold,
               sum(forecast) AS planned, sum(units * coalesce(listed_price, 0)) AS takings
        FROM {expand_levels_sql("run_days", 9)} GROUP BY ALL
    )
    SELECT run_name, level, member, max(n) AS n_series,
           avg((sold - planned) ^ 2) FILTER (days_left < 28) AS mse,
           avg(change ^ 2) FILTER (day > 29 AND days_left >= 28) AS scale,
           sqrt(mse / nullif(scale, 0)) AS rmsse,
           sum(takings) FILTER (days_left BETWEEN 28 AND 55) AS revenue
    FROM (
        SELECT *,
               sold - lag(sold) OVER (PARTITION BY run_name, level, member ORDER BY day) AS change
        FROM member_days
    ) GROUP BY run_name, level, member
"""

LEVEL_SCORES = with_shared_ctes(f"SELECT * EXCLUDE (revenue) FROM ({_MEMBER_SCORES})")

WEIGHTED_SCORES = with_shared_ctes(f"""
    WITH levels AS (
        SELECT run_name, level,
               sum(revenue * rmsse) / nullif(sum(revenue) FILTER (scale > 0), 0) AS wrmsse
        FROM ({_MEMBER_SCORES}) GROUP BY ALL
    )
    FROM levels UNION ALL SELECT run_name, 'overall', avg(wrmsse) FROM levels GROUP BY run_name
""")

ERRORS_BY_HORIZON = with_shared_ctes("""
    SELECT run_name, cat_id, (date - first_date + 1)::INT AS days_ahead, count(*) AS n_series,
           sum(units)::BIGINT AS actual_units, sum(forecast) AS forecast_units,
           avg(abs(forecast - units)) AS mae, sqrt(avg((forecast - units) ^ 2)) AS rmse,
           sum(abs(forecast - units)) / nullif(sum(units), 0) AS wape,
           sum(forecast) / nullif(sum(units), 0) AS bias_ratio
    FROM matched JOIN (SELECT run_name, min(date) AS first_date FROM runs GROUP BY ALL)
        USING (run_name)
    GROUP BY ALL
""")

BEST_RUNS = with_shared_ctes("""
    WITH competing AS (
        SELECT item_store, run_name, avg((forecast - units) ^ 2) AS mse
        FROM matched WHERE days_left < 28 GROUP BY ALL HAVING count(*) = 28
    ),
    naive AS (
        SELECT item_store, avg((units - earlier) ^ 2) AS naive_mse
        FROM (
            SELECT *, lag(units, 28) OVER (PARTITION BY item_store ORDER BY day) AS earlier
            FROM days
        ) WHERE days_left < 28 GROUP BY ALL
    )
    SELECT item_store, count(run_name)::INT AS n_runs,
           first(run_name ORDER BY mse, run_name) AS best_run, min(mse) AS best_mse, naive_mse,
           min(mse) < naive_mse AS beats_naive
    FROM naive LEFT JOIN competing USING (item_store) GROUP BY item_store, naive_mse
""")

BASELINE_BACKTEST = with_shared_ctes("""
    WITH origins AS (
        SELECT item_store, dept_id, day AS known, date AS cutoff, units AS last_value,
               list(units) OVER (own ROWS 6 PRECEDING) AS week,
               avg(units) OVER (own ROWS 27 PRECEDING) AS mean,
               avg(change ^ 2) FILTER (day > 29) OVER own AS scale
        FROM (
            SELECT *, units - lag(units) OVER (PARTITION BY item_store ORDER BY day) AS change
            FROM days
        ) WINDOW own AS (PARTITION BY item_store ORDER BY day)
        QUALIFY day >= 56 AND days_left > 0 AND days_left % 28 = 0
    ),
    errors AS (
        SELECT cutoff, origins.dept_id, origins.item_store, scale,
               unnest(['last_value', 'last_week', 'mean_28']) AS method,
               units - unnest([last_value, week[(day - known - 1) % 7 + 1], mean]) AS error
        FROM origins JOIN cells
            ON cells.item_store = origins.item_store AND day - known BETWEEN 1 AND 28
    ),
    per_series AS (
        SELECT cutoff, method, dept_id, sqrt(avg(error ^ 2) / nullif(scale, 0)) AS rmsse,
               avg(abs(error)) AS mae
        FROM errors GROUP BY cutoff, method, dept_id, item_store, scale
    )
    SELECT cutoff, method, dept_id, count(rmsse) AS n_scored, avg(rmsse) AS mean_rmsse,
           avg(mae) AS mae
    FROM per_series GROUP BY ALL
""")

# Exponential smoothing as a weighted sum: the observation at lag k has weight 0.1 * 0.9^k.
INTERMITTENT_FORECASTS = with_shared_ctes("""
    WITH sales AS (
        SELECT item_store, units, coalesce(day - lag(day) OVER own, 1) AS waited,
               CASE WHEN row_number() OVER own = 1 THEN 1 ELSE 0.1 END
                   * 0.9 ^ (count(*) OVER (PARTITION BY item_store) - row_number() OVER own)
                   AS weight
        FROM days WHERE units > 0 AND days_left >= 28
        WINDOW own AS (PARTITION BY item_store ORDER BY day)
    ),
    fits AS (
        SELECT item_store, sum(weight * units) AS size, sum(weight * waited) AS gap
        FROM sales GROUP BY ALL
    )
    SELECT item_store, size, gap, forecast, avg((units - forecast) ^ 2) AS holdout_mse
    FROM (
        SELECT *, coalesce(0.95 * size / gap, 0) AS forecast
        FROM days LEFT JOIN fits USING (item_store) WHERE days_left < 28
    ) GROUP BY ALL
""")
