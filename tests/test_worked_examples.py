"""Tests for jobs on a three-series dataset small enough to calculate expected values by hand.

The data covers 84 days starting on a Monday. In store A, tea sells 0, 2, 0, 2, ... at 2.00 and jam
sells 1 a day at 0.50. In store B, tea sells 4 a day at 1.00 in the first week, 1 a day at 2.00 in
the second, and nothing afterwards. The last 28 days are the holdout period and the preceding 28
are the training period.
"""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aislecast.operators.features import build_revenue_features
from aislecast.operators.prices import PRICE_COLUMNS
from aislecast.queries import accuracy, finance, hierarchy, profiles
from tests.support import day, make_calendar, make_frame

UNITS = {
    "tea__A": [0, 2] * 42,
    "jam__A": [1] * 84,
    "tea__B": [4] * 7 + [1] * 7 + [0] * 70,
}
PRICES = [("A", "tea", week, 2.0) for week in range(12)] + [("A", "tea", 5, 1.0)]
PRICES += [
    ("A", "jam", 0, 0.5),
    ("A", "jam", 1, None),
    ("B", "tea", 0, 1.0),
    ("B", "tea", 1, 2.0),
]

# (run, series, day, forecast). The "ties" and "halves" runs have sums ending in .5 to test rounding.
FORECASTS = [("flat", series, n, 1.0) for series in UNITS for n in range(57, 85)]
FORECASTS += [("gap", "tea__A", 57, None), ("gap", "tea__A", 58, 2.0)]
FORECASTS += [("ties", "tea__A", 85, 1.25), ("ties", "jam__A", 85, 1.25)]
FORECASTS += [("halves", "tea__A", 85, 0.5), ("halves", "jam__A", 85, 0.5)] * 2
FORECASTS += [("ties", "tea__B", 85, 1.5), ("halves", "tea__B", 85, 0.5)]

# (plan_id, level, member, forecast), all for the same date.
PLANS = [
    (1, "total", "all", 34.0),
    (1, "store_id", "A", 10.0),
    (1, "store_id", "B", None),
]
PLANS += [(1, "item_store", "tea__A", None), (1, "item_store", "tea__B", 3.0)]
PLANS += [(2, "store_id", "A", 6.0), (2, "item_store", "tea__A", -1.0)]
PLANS += [(2, "item_store", "jam__A", 0.0), (2, "item_store", "unknown__A", 9.0)]


def _ids(series_id: str) -> dict:
    item, store = series_id.split("__")
    state = {"A": "CA", "B": "TX"}[store]
    return {
        "item_id": item,
        "dept_id": "D",
        "cat_id": "C",
        "store_id": store,
        "state_id": state,
    }


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("chain")
    tables = {
        "calendar": make_calendar(spark, 112).toArrow().to_pylist(),
        "sales_wide": [
            {
                "id": series,
                **_ids(series),
                **{f"d_{n}": qty for n, qty in enumerate(units, 1)},
            }
            for series, units in UNITS.items()
        ],
        "sell_prices": [dict(zip(PRICE_COLUMNS, row)) for row in PRICES],
        "base_forecasts": [
            dict(run_name=run, item_store=series, forecast=units, **_ids(series))
            | {"date": day(n), "wm_yr_wk": (n - 1) // 7}
            for run, series, n, units in FORECASTS
        ],
        "level_plans": [
            dict(zip(["plan_id", "level", "member", "forecast"], row), date=day(85))
            for row in PLANS
        ],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


# Maps each job to a filter predicate and the expected rows after filtering.
EXAMPLES = {
    hierarchy.ranked_totals: (
        "run_name IN ('ties', 'halves') AND level = 'state_id'",
        [
            ("halves", "state_id", "CA", 1, 1, 100.0),
            ("halves", "state_id", "TX", 0, 2, 0.0),
            ("ties", "state_id", "CA", 2, 1, 100.0),
            ("ties", "state_id", "TX", 2, 2, 100.0),
        ],
    ),
    hierarchy.totals_audit: (
        "run_name = 'halves'",
        [
            ("halves", "cat_id", 2, 2, 0, "Pass"),
            ("halves", "state_id", 2, 1, 1, "Check"),
        ],
    ),
    hierarchy.whole_unit_plan: (
        "run_name IN ('ties', 'halves')",
        [
            ("halves", "jam__A", day(85), "A", 0.5, 1),
            ("halves", "tea__A", day(85), "A", 0.5, 0),
            ("halves", "tea__B", day(85), "B", 0.5, 0),
            ("ties", "jam__A", day(85), "A", 1.25, 1),
            ("ties", "tea__A", day(85), "A", 1.25, 1),
            ("ties", "tea__B", day(85), "B", 1.5, 2),
        ],
    ),
    hierarchy.reconcile_top_down: (
        "true",
        [
            (1, "tea__A", day(85), 84 / 119, 24.0),
            (1, "tea__B", day(85), 35 / 119, 10.0),
        ],
    ),
    hierarchy.reconcile_middle_out: (
        "level IN ('total', 'item_store')",
        [
            (1, "item_store", "tea__A", day(85), 10.0),
            (1, "item_store", "tea__B", day(85), 3.0),
            (1, "total", "all", day(85), 13.0),
            (2, "item_store", "jam__A", day(85), 3.0),
            (2, "item_store", "tea__A", day(85), 3.0),
            (2, "total", "all", day(85), 6.0),
        ],
    ),
    profiles.panel_profile: (
        "level IN ('total', 'item_id', 'item_store')",
        [
            ("item_id", 2, day(1), day(84), 203, 35),
            ("item_store", 3, day(1), day(84), 203, 42 + 70),
            ("total", 1, day(1), day(84), 203, 0),
        ],
    ),
    profiles.price_elasticity: ("true", [("jam", 1, 1, None), ("tea", 2, 14, -2.0)]),
    profiles.zero_sales_spells: (
        "true",
        [("tea__B", day(15), day(84), 70, True, 2.5, 175.0)],
    ),
    accuracy.rmsse_scorecard: (
        "level = 'total'",
        [
            ("flat", "total", "all", 3, 1, 1, 0.5),
            ("gap", "total", "all", 1, 0, 0, None),
        ],
    ),
    accuracy.level_rmsse: (
        "level IN ('total', 'store_id')",
        [
            ("flat", "store_id", "A", 2, 1.0, 4.0, 0.5),
            ("flat", "store_id", "B", 1, 1.0, 0.0, None),
            ("flat", "total", "all", 3, 2.0, 4.0, 0.5**0.5),
        ],
    ),
    accuracy.weighted_rmsse: (
        "level IN ('total', 'store_id', 'overall')",
        [
            ("flat", "overall", (4 * 0.5**0.5 + 5 * 0.5) / 9),
            ("flat", "store_id", 0.5),
            ("flat", "total", 0.5**0.5),
        ],
    ),
    accuracy.intermittent_forecast: (
        "item_store != 'tea__A'",
        [
            ("jam__A", 1.0, 1.0, 0.95, 0.05**2),
            ("tea__B", size := 1 + 3 * 0.9**7, 1.0, 0.95 * size, (0.95 * size) ** 2),
        ],
    ),
    finance.revenue_classes: (
        "true",
        [
            ("jam__A", 4200, 2, 4 / 6, "A"),
            ("tea__A", 16_800, 1, 0.0, "A"),
            ("tea__B", 4200, 3, 5 / 6, "B"),
        ],
    ),
    finance.order_quantities: (
        "dow = 0",
        [
            ("jam__A", 0, 8, 1, 0, 0),
            ("tea__A", 0, 7, 2, 0, 4),
            ("tea__B", 0, 8, 1, 0, 4),
        ],
    ),
}


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_matches_hand_calculated_values(spark, chain, job):
    predicate, expected = EXAMPLES[job]
    rows = sorted(map(tuple, job(spark, chain).filter(predicate).collect()))
    assert rows == [pytest.approx(row) for row in expected]


def test_revenue_target_encoding_uses_only_prior_dates_on_sparse_sales(spark):
    sales = [
        ("tea", 1, "D", 3),
        ("jam", 1, "D", 9),
        ("tea", 9, "D", 0),
        ("tea", 30, None, 1),
    ]
    sales = make_frame(
        spark,
        [
            (f"{item}__S", item, dept, day(n), n // 7, units)
            for item, n, dept, units in sales
        ],
        "item_store string, item_id string, dept_id string, date date, wm_yr_wk long, units long",
    )
    prices = make_frame(
        spark,
        [("S", "tea", 0, 2.0, 1.1, "top"), ("S", "tea", 0, 1.0, 0.5, "low")],
        """store_id string, item_id string, wm_yr_wk long, sell_price double, price_gap double,
        shelf string""",
    )
    df, feature_columns = build_revenue_features(sales, prices, ["item_id", "dept_id"])
    assert feature_columns == ["price_gap", "te_item_id", "te_dept_id"]
    assert df.orderBy("item_id", "date").select(
        "shelf", "revenue", *feature_columns
    ).collect() == [
        (None, None, None, None, None),
        ("top", 6.0, 1.1, None, None),
        (None, 0.0, None, 6.0, 6.0),
        (None, 2.0, None, 3.0, None),
    ]
