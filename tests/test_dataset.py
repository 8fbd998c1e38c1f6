"""Tests for reading and validating the three CSV files. The invalid files are synthetic."""

import pytest

from aislecast.errors import DataValidationError
from aislecast.sources.dataset import read_dataset, read_prices, write_prices
from aislecast.sources.deliveries import DeliveryLoader
from aislecast.sources.tables import RetailTables
from aislecast.sources.validation import CALENDAR_FILE, PRICES_FILE, SALES_FILE
from tests.support import day, make_frame

SALES_ID_HEADER = "id,item_id,dept_id,cat_id,store_id,state_id"
CALENDAR_HEADER = "date,d,wm_yr_wk,snap_ca,snap_tx,snap_wi"
PRICES_HEADER = "store_id,item_id,wm_yr_wk,sell_price"
VALID_CSV_FILES = {
    SALES_FILE: f"{SALES_ID_HEADER},d_1,d_2\nx,tea,D,C,S,CA,3,0",
    CALENDAR_FILE: f"{CALENDAR_HEADER}\n2024-01-01,d_1,1,0,0,0\n2024-01-02,d_2,1,1,0,0",
    PRICES_FILE: f"{PRICES_HEADER}\nS,tea,1,2.5\nS,tea,2,",
}


def _read(spark, data_dir, overrides, **options):
    for name, text in (VALID_CSV_FILES | overrides).items():
        if text is not None:
            (data_dir / name).write_text(text, encoding="utf-8")
    return read_dataset(spark, str(data_dir), **options)


@pytest.mark.parametrize(
    ("file_name", "text", "rule"),
    [
        (SALES_FILE, None, "missing_file"),
        (SALES_FILE, "", "missing_columns"),
        (
            SALES_FILE,
            f"{SALES_ID_HEADER.upper()},d_1\nx,tea,D,C,S,CA,1",
            "missing_columns",
        ),
        (SALES_FILE, f"{SALES_ID_HEADER},D_1\nx,tea,D,C,S,CA,1", "no_day_columns"),
        (SALES_FILE, f"{SALES_ID_HEADER},d_1,d_2\nx,tea,D,C,S,CA,-1,", "null_cells"),
        (SALES_FILE, f"{SALES_ID_HEADER},d_1,d_2\nx,tea,D,C,S,CA,1", "null_cells"),
        (SALES_FILE, f"{SALES_ID_HEADER},d_1\nx,tea,D,C,S,CA,NaN", "null_cells"),
        (SALES_FILE, f"{SALES_ID_HEADER},d_1\nx,tea,D,C,S,CA,-1", "negative_cells"),
        (CALENDAR_FILE, None, "missing_file"),
        (CALENDAR_FILE, "date,d,wm_yr_wk\n2024-01-01,d_1,1", "missing_columns"),
        (
            CALENDAR_FILE,
            f"{CALENDAR_HEADER}\n2024-01-01,d_1,1,0,0,0\n2024-01-02,d_1,1,0,0,0",
            "repeated_days",
        ),
        (PRICES_FILE, "store_id,item_id,sell_price\nS,tea,1", "missing_columns"),
        (PRICES_FILE, f"{PRICES_HEADER}\nS,tea,1,0", "nonpositive_prices"),
    ],
)
def test_each_validation_rule_rejects_invalid_input(
    spark, tmp_path, file_name, text, rule
):
    with pytest.raises(DataValidationError) as exc_info:
        _read(spark, tmp_path, {file_name: text})
    assert (exc_info.value.file_name, exc_info.value.rule) == (file_name, rule)


def test_reports_first_invalid_file(spark, tmp_path):
    with pytest.raises(DataValidationError, match=CALENDAR_FILE):
        _read(spark, tmp_path, {CALENDAR_FILE: "date", PRICES_FILE: None})


def test_validates_series_excluded_from_sample(spark, tmp_path):
    with pytest.raises(DataValidationError, match="negative_cells"):
        _read(
            spark,
            tmp_path,
            {SALES_FILE: f"{SALES_ID_HEADER},d_1\nx,tea,D,C,S,CA,-1"},
            sample_fraction=0.1,
        )


def test_resolves_columns_by_name(spark, tmp_path):
    overrides = {
        SALES_FILE: f'd_9,a.b,ID,d_2,{SALES_ID_HEADER},d_2\n7,"x,y",z,3.0,x, tea,D,C,S,CA,oops',
        CALENDAR_FILE: "snap_WI,snap_TX,snap_CA,wday,wm_yr_wk,d,date\n0,0,1,Tue,5,d_2,2024-01-02",
    }
    dataset = _read(spark, tmp_path, overrides)
    sales_df = dataset.sales.select("item_store", "d", "units", "date", "wm_yr_wk")
    assert sorted(sales_df.collect()) == [
        (" tea__S", "d_2", 3, day(2), 5),
        (" tea__S", "d_9", 7, None, None),
    ]
    assert dict(sales_df.dtypes)["units"] == "bigint"
    assert dataset.calendar.first().snap_ca == 1
    assert (dataset.n_series, dataset.date_range) == (1, (day(2), day(2)))


def test_header_only_sales_file_has_no_series(spark, tmp_path):
    dataset = _read(spark, tmp_path, {SALES_FILE: f"{SALES_ID_HEADER},d_1,d_2"})
    assert dataset.n_series == 0 and dataset.sales.isEmpty()


def test_whole_units_option_controls_units_type(spark, tmp_path):
    fractional_sales = {SALES_FILE: f"{SALES_ID_HEADER},d_1,d_2\nx,tea,D,C,S,CA,0.5,2"}
    dataset = _read(spark, tmp_path, fractional_sales, whole_units=False)
    assert [row.units for row in dataset.sales.orderBy("d").collect()] == [0.5, 2.0]
    assert (
        dict(_read(spark, tmp_path, {}, whole_units=False).sales.dtypes)["units"]
        == "double"
    )
    with pytest.raises(DataValidationError, match="fractional_cells"):
        _read(spark, tmp_path, fractional_sales)


def test_parses_only_plain_decimal_prices_and_preserves_extra_columns(spark, tmp_path):
    lines = ["S,tea,1,Inf,a,NaN", "S,tea,2,1e3,,2e-4", "S,tea,3,2.50,b,x"]
    overrides = {PRICES_FILE: "\n".join([f"{PRICES_HEADER},shelf,price_gap", *lines])}
    prices_df = _read(spark, tmp_path, overrides).prices
    assert [row[3:] for row in prices_df.collect()] == [
        (None, "a", None),
        (None, None, 0.0002),
        (2.5, "b", None),
    ]


def test_extreme_prices_round_trip_through_export(spark, tmp_path):
    rows = [
        ("S", "tea", week, price) for week, price in enumerate([1.25e-5, 3e12, None])
    ]
    schema = "store_id string, item_id string, wm_yr_wk long, sell_price double"
    write_prices(make_frame(spark, rows, schema), str(tmp_path))
    assert read_prices(spark, str(tmp_path)).orderBy("wm_yr_wk").collect() == rows


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    sales_dir = tmp_path / SALES_FILE
    sales_dir.mkdir()
    (sales_dir / "a.csv").write_text(f"{SALES_ID_HEADER},d_1,d_2\nx,tea,D,C,S,CA,1,2")
    (sales_dir / "b.csv").write_text(f"{SALES_ID_HEADER},d_2,d_1\nx,jam,D,C,S,CA,1,2")
    with pytest.raises(Exception, match="header does not conform"):
        _read(spark, tmp_path, {SALES_FILE: None})


def test_each_rejected_delivery_reports_first_failed_rule(spark, awkward):
    result = DeliveryLoader(RetailTables(spark, awkward).delivery_lines).take_in()
    assert sorted(result.rejections.collect()) == [
        (4, SALES_FILE, "no_day_columns"),
        (5, SALES_FILE, "missing_columns"),
        (6, SALES_FILE, "null_cells"),
        (7, SALES_FILE, "negative_cells"),
        (8, SALES_FILE, "missing_columns"),
        (9, SALES_FILE, "missing_columns"),
        (10, CALENDAR_FILE, "repeated_days"),
        (11, CALENDAR_FILE, "missing_columns"),
        (12, PRICES_FILE, "nonpositive_prices"),
        (14, PRICES_FILE, "missing_columns"),
    ]
    quoted_line_df = result.sales.filter("delivery_id = 1 AND line_no = 2").orderBy("d")
    assert quoted_line_df.select(
        "item_store", "dept_id", "cat_id", "d", "units"
    ).collect() == [
        ('jam, "red"__CA_1', None, " food", d, units)
        for d, units in [("d_1", 0.0), ("d_2", 0.5), ("d_x", 7.0)]
    ]
