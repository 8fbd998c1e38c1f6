"""A small retail dataset that covers the edge cases the jobs must handle.

All data, including the malformed CSV lines, is synthetic.
"""

import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

FIRST_DATE = datetime.date(2021, 10, 6)
N_DAYS = 171
CALENDAR_DAYS = 240

# Item, department, category, store and state. IDs differ by case, whitespace and Unicode form.
SERIES = [
    ("tea", "drinks", "food", "CA_1", "CA"),
    ("tea", "drinks", "food", "ca_1", "ca"),
    ("tea", "drinks", "food", "CA_1 ", "CA"),
    ("tea", "drinks", "food", "TX_1", "TX"),
    ("café", "drinks", "food", "CA_1", "CA"),
    ("café", "drinks", "food", "CA_1", "CA"),
    ('jam, "red"', "spreads", "food", "WI_1", "WI"),
    ('jam, "red"', "gifts", "home", "NV_1", "NV"),
    ("\U0001f9fc soap", "gifts", "home", "TX_1", "TX"),
    ("ｓoap", "gifts", "home", "TX_1", "TX"),
    (" mop\\", "tools", "home", "OR_1", "OR"),
    ("#broom", "tools", "home", "WI_1", "WI"),
    ("two\nlines", "", "home", "WI_1", "WI"),
    ("bucket", "tools", "home", "CA_1", "CA"),
    ("null", "tools", "home", "NV_1", "NV"),
]
UNKNOWN_SERIES = ("kite", "toys", "play", "ZZ_9", "ZZ")
ID_COLUMNS = ("item_id", "dept_id", "cat_id", "store_id", "state_id")


def write_edge_case_dataset(output_dir: Path) -> str:
    """Write the seven tables as Parquet with shuffled rows, and return the output directory."""
    rng = np.random.default_rng(7)
    units = _generate_units(rng)
    tables = {
        "calendar": _make_calendar_table(),
        "sales_wide": _make_sales_table(units),
        "sell_prices": _make_prices_table(rng),
        "sales_feed": _make_sales_feed_table(rng),
        "base_forecasts": _make_forecasts_table(units, rng),
        "level_plans": _make_plans_table(rng),
        "delivery_lines": _make_deliveries_table(),
    }
    for name, table in tables.items():
        pq.write_table(
            table.take(rng.permutation(len(table))), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _day_to_date(day: int) -> datetime.date:
    return FIRST_DATE + datetime.timedelta(days=int(day))


def _wm_yr_wk(day: int) -> int:
    week_index = (int(day) + 4) // 7 + 35
    return 12100 + week_index // 52 * 100 + week_index % 52


def _item_store_key(ids: tuple) -> str:
    return f"{ids[0]}__{ids[3]}"


def _make_calendar_table() -> pa.Table:
    days = range(CALENDAR_DAYS)
    snap_flags = {
        name: pa.array([day % period == 0 for day in days]).cast(pa.int32())
        for name, period in (("snap_ca", 3), ("snap_tx", 4), ("snap_wi", 5))
    }
    return pa.table(
        {
            "date": [_day_to_date(day) for day in days],
            "d": [f"d_{day + 1}" for day in days],
            "wm_yr_wk": [_wm_yr_wk(day) for day in days],
            "event_name_1": ['Fête, "big"' if day % 17 == 3 else None for day in days],
            **snap_flags,
        }
    )


def _generate_units(rng: np.random.Generator) -> np.ndarray:
    phases = rng.uniform(0, 6, (len(SERIES), 1))
    seasonality = 1 + 0.5 * np.sin(np.arange(N_DAYS) * 2 * np.pi / 7 + phases)
    units = rng.poisson(rng.uniform(0.3, 9, (len(SERIES), 1)) * seasonality)
    units[10] = 0
    units[11] = 3
    units[12, :-9] = 0
    units[1, :70] = 0
    units[2, 100:] = 0
    units[3, 1:8], units[3, 40:46], units[3, [0, 8, 39, 46]] = 0, 0, 2
    units[4, 77] = 400
    units[5] = np.where(np.arange(N_DAYS) % 2, 3, 17) * (np.arange(N_DAYS) > 0)
    return units


def _make_sales_table(units: np.ndarray) -> pa.Table:
    day_columns = {
        f"d_{day + 1}": units[:, day] for day in sorted(range(N_DAYS), key=str)
    }
    id_columns = dict(zip(ID_COLUMNS, zip(*SERIES)))
    return pa.table(
        {**day_columns, "id": [f"row {n}" for n in range(len(SERIES))], **id_columns}
    )


def _make_prices_table(rng: np.random.Generator) -> pa.Table:
    rows = []
    for series_idx, (item, _, _, store, _) in enumerate([*SERIES[1:], UNKNOWN_SERIES]):
        for week in sorted(
            {_wm_yr_wk(day) for day in range(series_idx * 7, CALENDAR_DAYS + 14)}
        ):
            price = 2.5 if series_idx == 12 else round(rng.uniform(1, 6), 2)
            price_cases = [
                [price],
                [price],
                [price] * 2,
                [price, price + 1],
                [None],
                [None, price],
                [],
            ]
            key = {"store_id": store, "item_id": item, "wm_yr_wk": week}
            for value in price_cases[
                0 if series_idx == 12 else rng.integers(len(price_cases))
            ]:
                rows.append(key | {"sell_price": value})
    return pa.Table.from_pylist(rows)


def _make_sales_feed_table(rng: np.random.Generator) -> pa.Table:
    rows = []
    for series_idx, ids in enumerate([*SERIES[1:], UNKNOWN_SERIES]):
        days = rng.integers(N_DAYS - 40, N_DAYS + 45 + 10 * (ids is UNKNOWN_SERIES), 70)
        sparse_series_days = {
            0: [N_DAYS + 3],
            1: [N_DAYS, N_DAYS + 27],
            2: [5, N_DAYS + 1],
        }
        for day in sparse_series_days.get(series_idx, days):
            report_date = _day_to_date(day + rng.choice([0, 1, 1, 1, 2, 30]))
            row = {
                "report_id": int(rng.integers(10**12)),
                **dict(zip(ID_COLUMNS, ids)),
                "date": _day_to_date(day),
                "units": int(rng.poisson(4)),
                "reported_at": datetime.datetime.combine(
                    report_date, datetime.time(23, 59)
                ),
                "note": "späte Zählung " * 500 if rng.random() < 0.05 else None,
            }
            corruptions = [
                *[{name: None} for name in (*ID_COLUMNS, "date", "units")],
                {"units": -2},
                {"date": datetime.date(1999, 1, 1)},
                {"dept_id": "moved", "state_id": "TX"},
                {"item_id": None, "date": None, "units": None},
            ]
            if series_idx > 2 and rng.random() < 0.25:
                row |= corruptions[rng.integers(len(corruptions))]
            rows += [row] * rng.choice([1, 1, 1, 2, 9])
    return pa.Table.from_pylist(rows)


def _make_forecasts_table(units: np.ndarray, rng: np.random.Generator) -> pa.Table:
    holdout_days = range(N_DAYS - 28, N_DAYS)
    extended_days = range(N_DAYS - 31, N_DAYS + 28)

    def noisy_forecast(series_idx: int, day: int) -> float:
        return float(
            np.float32(units[series_idx % len(units), day - 56] * rng.uniform(0.4, 1.5))
        )

    runs = {
        "legacy": (holdout_days, noisy_forecast),
        "perfect": (
            holdout_days,
            lambda series_idx, day: float(units[series_idx % len(units), day]),
        ),
        "vendor": (
            extended_days,
            lambda *args: (
                None if rng.random() < 0.01 else noisy_forecast(*args) - 0.125
            ),
        ),
        "planner": (
            holdout_days[::2],
            lambda *args: round(noisy_forecast(*args) * 2) / 2,
        ),
        "year=22/Q1 déjà 100%": (extended_days[31:], lambda *args: 0.25),
        "": (holdout_days[:2], lambda *args: None),
    }
    rows = []
    for run_name, (days, forecast_fn) in runs.items():
        for series_idx, ids in enumerate([*SERIES[:-1], UNKNOWN_SERIES]):
            id_values = dict(zip(ID_COLUMNS, ids))
            if run_name == "" or (run_name == "planner" and series_idx == 3):
                id_values |= {"state_id": None, "dept_id": None}
            for day in days:
                row = {
                    "run_name": run_name,
                    "item_store": _item_store_key(ids),
                    **id_values,
                    "date": _day_to_date(day),
                }
                row |= {
                    "wm_yr_wk": _wm_yr_wk(day),
                    "forecast": forecast_fn(series_idx, day),
                }
                rows += [row] * rng.choice([1, 1, 1, 3])
    return pa.Table.from_pylist(rows)


def _make_plans_table(rng: np.random.Generator) -> pa.Table:
    rows = []
    for plan_id in range(16):
        sampled_series = [
            ids for ids in [*SERIES, UNKNOWN_SERIES] if rng.random() < 0.5
        ]
        for day in range(N_DAYS, N_DAYS + 3):
            node_totals = {}
            for ids in [SERIES[10]] if plan_id == 0 else sampled_series:
                value = 0.0 if plan_id == 1 else round(rng.uniform(-1, 9), 3)
                members = ("all", ids[4], ids[3], ids[2], ids[1], _item_store_key(ids))
                levels = (
                    "total",
                    "state_id",
                    "store_id",
                    "cat_id",
                    "dept_id",
                    "item_store",
                )
                for node in zip(levels, members):
                    node_totals[node] = node_totals.get(node, 0.0) + value
            for (level, member), value in node_totals.items():
                missing_level = {2: "total", 3: "store_id", 4: "item_store"}.get(
                    plan_id
                )
                if level == missing_level or (plan_id in (5, 6) and rng.random() < 0.4):
                    continue
                if plan_id < 12 and level != "item_store":
                    value = round(value + rng.uniform(0, 3), 3)
                row = {
                    "plan_id": plan_id,
                    "level": level,
                    "member": member,
                    "date": _day_to_date(day),
                }
                row["forecast"] = (
                    None if plan_id in (7, 8) and rng.random() < 0.3 else value
                )
                rows += [row] * rng.choice([1, 1, 2])
    return pa.Table.from_pylist(rows)


def _make_deliveries_table() -> pa.Table:
    sales = "sales_train_validation.csv"
    calendar = "calendar.csv"
    prices = "sell_prices.csv"
    id_header = "id,item_id,dept_id,cat_id,store_id,state_id"
    calendar_header = "date,d,wm_yr_wk,snap_ca,snap_tx,snap_wi"
    valid_files = {
        sales: [f"{id_header},d_1,d_2", "a,tea,drinks,food,CA_1,CA,1,0"],
        calendar: [
            calendar_header,
            "2022-01-01,d_1,12201,0,0,0",
            "2022-01-02,d_2,12201,1,0,0",
        ],
        prices: ["store_id,item_id,wm_yr_wk,sell_price", "CA_1,tea,12201,2.50"],
    }
    delivery_overrides = [
        {},
        {
            sales: [
                f'"d_2",note,{id_header},d_1,d_2,D_3,d_x',
                '"0.5","a,""b"",",a,"jam, ""red""",, food,CA_1,CA,-0,oops,?,007,extra',
                "",
                '2,,b,"",drinks,food,CA_1,CA,3.0,,,1',
                '2,,b,"",drinks,food,CA_1,CA,3.0,,,1',
            ]
        },
        {
            calendar: [
                calendar_header,
                "2022-02-30,d_1,12201.0,,,",
                "1/2/22,d_2,week",
                "2022-01-03,,1",
            ]
        },
        {sales: [f"{id_header},d_1,d_2"]},
        {sales: [id_header, "a,tea,drinks,food,CA_1,CA"]},
        {sales: [f"{id_header.upper()},d_1", "a,tea,drinks,food,CA_1,CA,-1"]},
        {
            sales: [
                f"{id_header},d_1,d_2,d_3",
                "a,tea",
                "a,b,c,d,e,f,1e3, 5,.5",
                "a,b,c,d,e,f,+1,5.,-2",
            ]
        },
        {sales: [f"{id_header},d_1", "a,tea,drinks,food,CA_1,CA,-0.25"], prices: []},
        {sales: ["", "a,tea,drinks,food,CA_1,CA,1,0"]},
        {sales: [], calendar: []},
        {
            calendar: [
                calendar_header,
                *["2022-01-01,d_1,12201,0,0,0"] * 3,
                "2022-01-02",
                '2022-01-02,""',
            ]
        },
        {calendar: ["date,wm_yr_wk", "2022-01-01,12201", "2022-01-01,12201"]},
        {
            prices: [
                "sell_price,store_id,item_id,wm_yr_wk",
                "0.00,CA_1",
                '"-1"',
                ",CA_1",
                "free",
            ]
        },
        {
            prices: [
                "store_id,item_id,wm_yr_wk,sell_price",
                "CA_1,tea",
                "CA_1,tea,12201,n/a",
            ]
        },
        {prices: ["store_id,item_id", "CA_1,tea"]},
        {
            sales: [
                f"{id_header},d_2,d_1",
                *[f"{n},item {n},d,c,CA_1,CA,{n},1" for n in range(700)],
            ]
        },
    ]
    return pa.Table.from_pylist(
        [
            {
                "delivery_id": delivery_id,
                "file_name": file_name,
                "line_no": line_no,
                "line": line,
            }
            for delivery_id, overrides in enumerate(delivery_overrides)
            for file_name, lines in (valid_files | overrides).items()
            for line_no, line in enumerate(lines, start=1)
        ]
    )
