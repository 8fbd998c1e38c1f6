"""DuckDB reference queries for :mod:`aislecast.queries.ingest`."""

from aislecast.queries.shared_sql import with_shared_ctes

LONG_SALES = with_shared_ctes("""
    SELECT item_store, item_id, dept_id, cat_id, store_id, state_id, d, units, date, wm_yr_wk
    FROM cells
""")

_DELIVERY_CTES = r"""
WITH fields AS (
    SELECT delivery_id, file_name, line_no, position,
           nullif(CASE WHEN regexp_full_match(field, '"([^"]|"")*"')
                       THEN replace(field[2:-2], '""', '"') ELSE field END, '') AS text
    FROM (
        SELECT *, unnest(parts) AS field, generate_subscripts(parts, 1) AS position
        FROM (
            SELECT delivery_id, file_name, line_no,
                   regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts
            FROM delivery_lines WHERE line <> ''
        )
    )
),
headers AS (
    SELECT delivery_id, file_name, text AS name, min(position) AS position
    FROM fields WHERE line_no = 1 GROUP BY ALL
),
records AS (
    SELECT delivery_id, file_name, line_no FROM delivery_lines WHERE line_no > 1 AND line <> ''
),
entries AS (
    SELECT delivery_id, file_name, line_no, name, text,
           CASE WHEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') THEN text::DOUBLE END AS number,
           file_name = 'sales_train_validation.csv' AND starts_with(name, 'd_') AS is_cell
    FROM records
    JOIN headers USING (delivery_id, file_name)
    LEFT JOIN fields USING (delivery_id, file_name, line_no, position)
),
facts AS (
    SELECT delivery_id, file_name, 'header' AS kind, name FROM headers
    UNION ALL BY NAME SELECT delivery_id, file_name, 'record' AS kind FROM records
    UNION ALL BY NAME SELECT *, 'entry' AS kind FROM entries
    UNION ALL BY NAME SELECT DISTINCT delivery_id FROM delivery_lines
),
sales_checks AS (
    SELECT delivery_id,
           (6 - count(*) FILTER (is_own AND kind = 'header' AND name IN
               ('id', 'item_id', 'dept_id', 'cat_id', 'store_id', 'state_id')))::INT
               AS missing_columns,
           count(*) FILTER (is_own AND kind = 'header' AND starts_with(name, 'd_'))::INT
               AS day_columns,
           count(*) FILTER (is_own AND kind = 'record') AS n_rows,
           count(*) FILTER (is_cell AND number IS NULL) AS null_cells,
           count(*) FILTER (is_cell AND number < 0) AS negative_cells,
           CASE WHEN missing_columns > 0 THEN 'missing_columns'
                WHEN day_columns = 0 THEN 'no_day_columns'
                WHEN null_cells > 0 THEN 'null_cells'
                WHEN negative_cells > 0 THEN 'negative_cells' END AS failed_rule
    FROM (SELECT *, file_name = 'sales_train_validation.csv' AS is_own FROM facts)
    GROUP BY delivery_id
),
calendar_checks AS (
    SELECT delivery_id,
           (6 - count(*) FILTER (is_own AND kind = 'header' AND name IN
               ('date', 'd', 'wm_yr_wk', 'snap_ca', 'snap_tx', 'snap_wi')))::INT AS missing_columns,
           count(*) FILTER (is_own AND kind = 'record') AS n_rows,
           count(*) FILTER (is_own AND kind = 'entry' AND name = 'd')
               - count(DISTINCT [text]) FILTER (is_own AND kind = 'entry' AND name = 'd')
               AS repeated_days,
           CASE WHEN missing_columns > 0 THEN 'missing_columns'
                WHEN repeated_days > 0 THEN 'repeated_days' END AS failed_rule
    FROM (SELECT *, file_name = 'calendar.csv' AS is_own FROM facts)
    GROUP BY delivery_id
),
price_checks AS (
    SELECT delivery_id,
           (4 - count(*) FILTER (is_own AND kind = 'header' AND name IN
               ('store_id', 'item_id', 'wm_yr_wk', 'sell_price')))::INT AS missing_columns,
           count(*) FILTER (is_own AND kind = 'record') AS n_rows,
           count(*) FILTER (is_own AND kind = 'entry' AND name = 'sell_price' AND number IS NULL)
               AS null_prices,
           count(*) FILTER (is_own AND name = 'sell_price' AND number <= 0) AS nonpositive_prices,
           CASE WHEN missing_columns > 0 THEN 'missing_columns'
                WHEN nonpositive_prices > 0 THEN 'nonpositive_prices' END AS failed_rule
    FROM (SELECT *, file_name = 'sell_prices.csv' AS is_own FROM facts)
    GROUP BY delivery_id
)
"""

SALES_FILE_CHECKS = f"{_DELIVERY_CTES} FROM sales_checks"
CALENDAR_FILE_CHECKS = f"{_DELIVERY_CTES} FROM calendar_checks"
PRICE_FILE_CHECKS = f"{_DELIVERY_CTES} FROM price_checks"

TIMELINE_CHECKS = f"""{_DELIVERY_CTES},
calendar_rows AS (
    SELECT delivery_id, line_no, max(text) FILTER (name = 'd') AS label,
           max(text) FILTER (name = 'date') AS written,
           CASE WHEN regexp_full_match(written, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN try_cast(written AS DATE) END AS date
    FROM entries WHERE file_name = 'calendar.csv' GROUP BY delivery_id, line_no
),
first_rows AS (
    SELECT delivery_id, label AS name, date FROM calendar_rows
    QUALIFY row_number() OVER (PARTITION BY delivery_id, label ORDER BY line_no) = 1
),
findings AS (
    SELECT delivery_id, name, date FROM headers LEFT JOIN first_rows USING (delivery_id, name)
    WHERE file_name = 'sales_train_validation.csv' AND starts_with(name, 'd_')
    UNION ALL BY NAME SELECT delivery_id, written FROM calendar_rows WHERE date IS NULL
    UNION ALL BY NAME SELECT DISTINCT delivery_id FROM delivery_lines
)
SELECT delivery_id, count(name)::INT AS day_columns, count(written) AS unreadable_dates,
       (count(name) - count(date))::INT AS undated_days,
       min(date) AS first_date, max(date) AS last_date,
       (count(date) - count(DISTINCT date))::INT AS repeated_dates,
       coalesce(last_date - first_date + 1 - count(DISTINCT date), 0)::INT AS missing_dates,
       CASE WHEN day_columns = 0 THEN 'no_day_columns'
            WHEN unreadable_dates > 0 THEN 'unreadable_dates'
            WHEN undated_days > 0 THEN 'undated_days'
            WHEN repeated_dates > 0 THEN 'repeated_dates'
            WHEN missing_dates > 0 THEN 'missing_dates' END AS failed_rule
FROM findings GROUP BY delivery_id
"""

ACCEPTED_DELIVERY_SALES = f"""{_DELIVERY_CTES},
accepted AS (
    SELECT delivery_id FROM sales_checks WHERE failed_rule IS NULL
    INTERSECT SELECT delivery_id FROM calendar_checks WHERE failed_rule IS NULL
    INTERSECT SELECT delivery_id FROM price_checks WHERE failed_rule IS NULL
),
ids AS (
    SELECT delivery_id, line_no,
           max(text) FILTER (name = 'item_id') || '__' || max(text) FILTER (name = 'store_id')
               AS item_store,
           max(text) FILTER (name = 'dept_id') AS dept_id,
           max(text) FILTER (name = 'cat_id') AS cat_id,
           max(text) FILTER (name = 'state_id') AS state_id
    FROM entries WHERE file_name = 'sales_train_validation.csv' GROUP BY ALL
),
calendars AS (
    SELECT delivery_id, max(text) FILTER (name = 'd') AS d,
           max(try_cast(text AS DATE))
               FILTER (name = 'date' AND text SIMILAR TO '[0-9]{{4}}(-[0-9][0-9]){{2}}') AS date,
           max(try_cast(number AS BIGINT))
               FILTER (name = 'wm_yr_wk' AND number = floor(number)) AS wm_yr_wk
    FROM entries WHERE file_name = 'calendar.csv' GROUP BY delivery_id, line_no
)
SELECT delivery_id, line_no, d, item_store, dept_id, cat_id, state_id, units, date, wm_yr_wk
FROM (SELECT delivery_id, line_no, name AS d, number AS units FROM entries WHERE is_cell)
JOIN accepted USING (delivery_id)
JOIN ids USING (delivery_id, line_no)
LEFT JOIN calendars USING (delivery_id, d)
"""

PRICE_AUDIT = with_shared_ctes("""
    WITH price_keys AS (
        SELECT store_id, item_id, wm_yr_wk, count(*) AS n_rows,
               count(DISTINCT sell_price) AS n_prices
        FROM sell_prices GROUP BY ALL
    ),
    sales_keys AS (SELECT store_id, item_id, wm_yr_wk, sum(units) AS units FROM cells GROUP BY ALL)
    SELECT store_id, coalesce(sum(n_rows), 0)::BIGINT AS price_rows,
           count(*) FILTER (n_rows > 1) AS repeated_keys,
           count(*) FILTER (n_prices > 1) AS conflicting_keys,
           count(*) FILTER (item_store IS NULL) AS orphan_keys,
           count(*) FILTER (units > 0 AND coalesce(n_prices, 0) = 0) AS unpriced_keys,
           coalesce(sum(units) FILTER (coalesce(n_prices, 0) = 0), 0)::BIGINT AS unpriced_units
    FROM price_keys
    FULL JOIN sales_keys USING (store_id, item_id, wm_yr_wk)
    LEFT JOIN series USING (store_id, item_id)
    GROUP BY store_id
""")

HIERARCHY_AUDIT = """
WITH reports AS (SELECT DISTINCT * FROM sales_feed),
links AS (
    SELECT link, child, parent, count(*) AS n FROM (
        SELECT 'item_dept' AS link, item_id AS child, dept_id AS parent FROM reports
        UNION ALL SELECT 'dept_cat', dept_id, cat_id FROM reports
        UNION ALL SELECT 'store_state', store_id, state_id FROM reports
    ) WHERE child IS NOT NULL GROUP BY ALL
)
SELECT link, child, sum(n)::BIGINT AS n_reports, count(parent) AS n_parents,
       coalesce(sum(n) FILTER (parent IS NULL), 0)::BIGINT AS null_parent_reports,
       first(parent ORDER BY n DESC, parent) FILTER (parent IS NOT NULL) AS main_parent
FROM links GROUP BY ALL HAVING null_parent_reports > 0 OR n_parents > 1
"""

REPORTED_WIDE_SALES = with_shared_ctes("""
    WITH reported AS (
        SELECT item_store, item_id, store_id,
               arg_max(dept_id, date) AS dept_id,
               arg_max(cat_id, date) AS cat_id,
               arg_max(state_id, date) AS state_id
        FROM winners GROUP BY ALL
    ),
    covered AS (
        SELECT date FROM calendar
        WHERE date BETWEEN (SELECT min(date) FROM winners) AND (SELECT max(date) FROM winners)
    )
    SELECT item_store AS id, item_id, dept_id, cat_id, store_id, state_id,
           list(coalesce(units, 0) ORDER BY date) AS units
    FROM (FROM reported, covered)
    LEFT JOIN (SELECT item_store, date, units FROM winners) USING (item_store, date)
    GROUP BY ALL
""")
