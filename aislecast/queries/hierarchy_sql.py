"""DuckDB reference queries for :mod:`aislecast.queries.hierarchy`."""

from aislecast.queries.shared_sql import expand_levels_sql, with_shared_ctes

LEVEL_SUMS = with_shared_ctes(f"""
    SELECT run_name, level, member, date, coalesce(sum(forecast), 0) AS forecast,
           count(*) AS n_series
    FROM {expand_levels_sql("runs", 9)} GROUP BY ALL
""")

DAILY_TOTALS = with_shared_ctes("""
    SELECT run_name, date, coalesce(sum(forecast), 0) AS forecast FROM runs GROUP BY ALL
""")

PLAN_COHERENCE = with_shared_ctes("""
    WITH sums AS (
        SELECT plan_id, level, date, coalesce(sum(forecast), 0) AS amount FROM plans GROUP BY ALL
    ),
    totals AS (
        SELECT plan_id, others.level, date, amount AS total
        FROM sums JOIN (SELECT DISTINCT plan_id, level FROM sums) others USING (plan_id)
        WHERE sums.level = 'total'
    ),
    compared AS (
        SELECT plan_id, level, count(total) > 0 AS has_total,
               count(*) FILTER (amount IS NULL OR total IS NULL) AS missing,
               count(*) FILTER (abs(amount - total) > 1e-6 + 1e-12 * abs(total)) AS bad,
               max(abs(amount - total)) FILTER (abs(amount - total) > 1e-6 + 1e-12 * abs(total))
                   AS gap
        FROM sums FULL JOIN totals USING (plan_id, level, date)
        WHERE level <> 'total' GROUP BY ALL
    )
    SELECT plan_id, level, CASE WHEN has_total THEN missing END AS missing_dates,
           CASE WHEN has_total THEN bad END AS bad_dates,
           CASE WHEN has_total THEN coalesce(gap, 0) END AS max_gap,
           CASE WHEN NOT has_total THEN 'no_total' WHEN missing + bad = 0 THEN 'coherent'
                ELSE 'incoherent' END AS status,
           bool_and(has_total AND missing + bad = 0) OVER (PARTITION BY plan_id) AS plan_coherent
    FROM compared
""")

_ROUNDED_TOTALS = f"""
    SELECT run_name, level, member, round_even(coalesce(sum(forecast), 0), 0)::BIGINT AS total_units
    FROM {expand_levels_sql("runs", 5)} GROUP BY ALL
"""

RANKED_TOTALS = with_shared_ctes(f"""
    SELECT *, row_number() OVER (own ORDER BY total_units DESC, member)::INT AS position,
           100.0::DOUBLE * total_units / greatest(max(total_units) OVER own, 1) AS pct_of_largest
    FROM ({_ROUNDED_TOTALS}) WHERE level IN ('state_id', 'cat_id')
    WINDOW own AS (PARTITION BY run_name, level)
""")

ROUNDING_DIFFERENCES = with_shared_ctes(f"""
    WITH totals AS ({_ROUNDED_TOTALS}),
    expected AS (
        SELECT run_name, unnest(['state_id', 'cat_id']) AS level, total_units AS expected_units
        FROM totals WHERE totals.level = 'total'
    )
    SELECT run_name, level, expected_units, coalesce(sum(total_units), 0)::BIGINT AS level_units,
           abs(level_units - expected_units) AS gap,
           CASE WHEN gap <= greatest(1e-6, 0.001 * expected_units) THEN 'Pass'
                ELSE 'Check' END AS status
    FROM expected LEFT JOIN totals USING (run_name, level)
    GROUP BY run_name, level, expected_units
""")

TOP_DOWN_PLANS = with_shared_ctes("""
    WITH weights AS (SELECT item_store, sum(units) AS weight FROM cells GROUP BY ALL),
    totals AS (SELECT plan_id, date, forecast AS total FROM plans WHERE level = 'total')
    SELECT plan_id, item_store, date,
           coalesce(weight / nullif(sum(weight) OVER own, 0), 1 / count(*) OVER own) AS share,
           share * total AS forecast
    FROM plans JOIN weights ON member = item_store JOIN totals USING (plan_id, date)
    WHERE level = 'item_store' AND total IS NOT NULL
    WINDOW own AS (PARTITION BY plan_id, date)
""")

MIDDLE_OUT_PLANS = with_shared_ctes(f"""
    WITH leaves AS (
        SELECT plan_id, date, series.*, greatest(coalesce(forecast, 0), 0) AS given
        FROM plans JOIN series ON member = item_store WHERE level = 'item_store'
    ),
    stores AS (
        SELECT plan_id, date, member AS store_id, forecast AS figure
        FROM plans WHERE level = 'store_id'
    ),
    scaled AS (
        SELECT *, CASE WHEN figure IS NULL THEN given
                       WHEN sum(given) OVER own = 0 THEN figure / count(*) OVER own
                       ELSE figure * given / sum(given) OVER own END AS planned
        FROM leaves LEFT JOIN stores USING (plan_id, date, store_id)
        WINDOW own AS (PARTITION BY plan_id, date, store_id)
    )
    SELECT plan_id, level, member, date, sum(planned) AS forecast
    FROM {expand_levels_sql("scaled", 6)} GROUP BY ALL
""")

WHOLE_UNIT_PLAN = with_shared_ctes("""
    SELECT *, floor(forecast)::BIGINT + (
               row_number() OVER (own ORDER BY forecast - floor(forecast) DESC, item_store)
               <= round_even(sum(forecast) OVER own, 0) - sum(floor(forecast)) OVER own
           )::BIGINT AS planned_units
    FROM (
        SELECT run_name, item_store, date, store_id, greatest(coalesce(forecast, 0), 0) AS forecast
        FROM runs
    ) WINDOW own AS (PARTITION BY run_name, store_id, date)
""")
