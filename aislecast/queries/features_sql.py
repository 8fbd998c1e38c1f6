"""DuckDB reference queries for :mod:`aislecast.queries.features`."""

from aislecast.queries.shared_sql import SALES_FEATURES, SERIES_WINDOW, with_shared_ctes

_ENCODED_IDS = ("item_id", "store_id", "dept_id")

_CALENDAR_FEATURES = """
    (isodow(date) - 1)::INT AS dow, month(date)::INT AS month,
    (isodow(date) >= 6)::INT AS is_weekend, (event_name_1 IS NOT NULL)::INT AS has_event,
    CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx WHEN 'WI' THEN snap_wi
                  ELSE 0 END AS snap
"""
_PRICE_RATIO = (
    "sell_price / avg(sell_price) OVER (series_days ROWS 27 PRECEDING) AS price_ratio"
)
_DATE_ENCODING_EXPRS = ", ".join(
    f"""(sum(units) OVER (PARTITION BY {name} ORDER BY day)
            - sum(units) OVER (PARTITION BY {name}, day))
        / nullif(rank() OVER (PARTITION BY {name} ORDER BY day) - 1, 0) AS te_{name}"""
    for name in _ENCODED_IDS
)
_ROW_ENCODING_EXPRS = ", ".join(
    f"""avg(units) OVER (PARTITION BY {name} ORDER BY day, item_store
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS te_{name}"""
    for name in _ENCODED_IDS
)

CALENDAR_FEATURES = with_shared_ctes(f"""
    SELECT item_store, date, state_id, {_CALENDAR_FEATURES} FROM cells JOIN calendar USING (date)
""")

PRICE_FEATURES = with_shared_ctes(f"""
    SELECT item_store, date, listed_price, sell_price, {_PRICE_RATIO} FROM days {SERIES_WINDOW}
""")

LAG_AND_ROLLING_FEATURES = with_shared_ctes(f"""
    SELECT item_store, date, units, {SALES_FEATURES}, day <= 28 AS is_warmup
    FROM cells {SERIES_WINDOW}
""")

ENCODINGS_BY_DATE = with_shared_ctes(
    f"SELECT item_store, date, {_DATE_ENCODING_EXPRS} FROM cells"
)

ENCODINGS_BY_ROW = with_shared_ctes(
    f"SELECT item_store, date, {_ROW_ENCODING_EXPRS} FROM cells"
)

FEATURE_MATRIX = with_shared_ctes(f"""
    SELECT item_store, date, units, sell_price, {_PRICE_RATIO}, {SALES_FEATURES}, {_DATE_ENCODING_EXPRS},
           {_CALENDAR_FEATURES}
    FROM days JOIN calendar USING (date) {SERIES_WINDOW}
    QUALIFY day >= 29
""")

TRAIN_AND_TEST_ROWS = with_shared_ctes("""
    SELECT item_store, date, units, (SELECT max(date) - 28 FROM cells) AS cutoff,
           CASE WHEN days_left < 28 THEN 'test' ELSE 'train' END AS split
    FROM days WHERE day >= 29
""")
