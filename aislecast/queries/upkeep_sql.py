"""DuckDB reference queries for :mod:`aislecast.queries.upkeep`."""

from aislecast.queries.shared_sql import SALES_FEATURES, SERIES_WINDOW, with_shared_ctes

MERGED_HISTORY = with_shared_ctes("""
    SELECT item_store, date, coalesce(winners.units, cells.units) AS units,
           cells.units AS previous_units, report_id
    FROM cells FULL JOIN winners USING (item_store, date)
""")

REFRESHED_FEATURES = with_shared_ctes(f"""
    WITH covered AS (
        SELECT date FROM calendar
        WHERE date >= (SELECT min(date) FROM cells) AND date <= greatest(
            (SELECT max(date) FROM cells),
            (SELECT max(date) FROM winners SEMI JOIN series USING (item_store))
        )
    ),
    merged AS (
        SELECT item_store, date, coalesce(winners.units, cells.units, 0) AS units
        FROM (SELECT item_store, date FROM series, covered)
        LEFT JOIN cells USING (item_store, date)
        LEFT JOIN winners USING (item_store, date)
    )
    SELECT item_store, date, units, {SALES_FEATURES} FROM merged {SERIES_WINDOW}
    QUALIFY lag_28 IS NOT NULL
""")

WORKING_FORECAST = """
SELECT item_store, date,
       greatest(last(forecast ORDER BY tier, run_name), 0) AS forecast,
       last(run_name ORDER BY tier, run_name) AS run_name,
       first(forecast ORDER BY tier, run_name) AS first_forecast
FROM (
    SELECT *, CASE run_name WHEN 'vendor' THEN 1 WHEN 'planner' THEN 2 ELSE 0 END AS tier
    FROM base_forecasts WHERE forecast IS NOT NULL
) GROUP BY item_store, date
"""
