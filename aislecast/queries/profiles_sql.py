"""DuckDB reference queries for the exact results of :mod:`aislecast.queries.profiles`."""

from aislecast.queries.shared_sql import expand_levels_sql, with_shared_ctes

LEVEL_PROFILE = with_shared_ctes(f"""
    SELECT level, count(DISTINCT member) AS n_series, min(date) AS first_date,
           max(date) AS last_date, sum(sold)::BIGINT AS units,
           count(*) FILTER (sold = 0) AS zero_days
    FROM (SELECT level, member, date, sum(units) AS sold FROM {expand_levels_sql("cells", 9)} GROUP BY ALL)
    GROUP BY level
""")

INTERMITTENCY_CLASSES = with_shared_ctes("""
    WITH sums AS (
        SELECT item_store, count(*) FILTER (units > 0)::INT AS selling_days,
               coalesce(max(day) - min(day) FILTER (units > 0) + 1, 0)::INT AS active_days,
               sum(units) AS sold, sum(units::HUGEINT * units) AS squares
        FROM cells GROUP BY item_store
    )
    SELECT item_store, selling_days, active_days,
           active_days / nullif(selling_days, 0) AS mean_interval,
           (selling_days * squares - sold * sold) / nullif(sold * sold, 0) AS size_cv2,
           CASE WHEN selling_days = 0 THEN 'none'
                WHEN mean_interval >= 1.32 AND size_cv2 >= 0.49 THEN 'lumpy'
                WHEN mean_interval >= 1.32 THEN 'intermittent'
                WHEN size_cv2 >= 0.49 THEN 'erratic' ELSE 'smooth' END AS pattern
    FROM sums
""")

CALENDAR_LIFT = with_shared_ctes("""
    WITH flagged AS (
        SELECT state_id, dept_id, units, unnest(['weekend', 'event', 'snap']) AS driver,
               unnest([
                   isodow(date) >= 6,
                   event_name_1 IS NOT NULL,
                   CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx
                                 WHEN 'WI' THEN snap_wi ELSE 0 END = 1
               ]) AS flag
        FROM cells JOIN calendar USING (date)
    )
    SELECT driver, state_id, dept_id, count(*) FILTER (flag) AS flagged_cells,
           avg(units) FILTER (flag) AS flagged_mean, avg(units) FILTER (NOT flag) AS other_mean,
           flagged_mean / nullif(other_mean, 0) AS lift
    FROM flagged GROUP BY driver, state_id, dept_id
""")

ZERO_SALES_STREAKS = with_shared_ctes("""
    WITH marked AS (
        SELECT *, count(*) FILTER (units > 0) OVER series_days AS sales_so_far,
               avg(units) OVER (series_days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean
        FROM days WINDOW series_days AS (PARTITION BY item_store ORDER BY day)
    )
    SELECT item_store, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS n_days,
           min(days_left) = 0 AS ongoing, arg_min(mean, day) AS prior_mean,
           prior_mean * n_days AS lost_units
    FROM marked WHERE units = 0 AND sales_so_far > 0
    GROUP BY item_store, sales_so_far HAVING n_days >= 7
""")

PRICE_ELASTICITY = with_shared_ctes("""
    WITH weeks AS (
        SELECT item_id, item_store, wm_yr_wk, ln(listed_price) AS x, avg(units) AS mean_units
        FROM days WHERE listed_price IS NOT NULL GROUP BY ALL HAVING sum(units) > 0
    ),
    centred AS (
        SELECT item_id, item_store, x - avg(x) OVER own AS dx,
               ln(mean_units) - avg(ln(mean_units)) OVER own AS dy,
               min(x) OVER own < max(x) OVER own AS varies
        FROM weeks WINDOW own AS (PARTITION BY item_store)
    )
    SELECT item_id, count(DISTINCT item_store) AS n_series, count(*) AS n_weeks,
           CASE WHEN bool_or(varies) THEN round(sum(dx * dy) / sum(dx * dx), 6) END AS elasticity
    FROM centred GROUP BY item_id
""")

# Exact distinct counts that approx_selling_range estimates with sketches.
EXACT_ASSORTMENT_PROFILE = with_shared_ctes(f"""
    SELECT level, member, wm_yr_wk, sum(units)::BIGINT AS units,
           count(DISTINCT item_id) AS selling_items, count(DISTINCT item_store) AS selling_series
    FROM {expand_levels_sql("cells", 5)} WHERE units > 0 GROUP BY ALL
""")
