"""Validate and load raw CSV deliveries, stored as text lines with a separate header per file.

``lines`` has ``delivery_id``, ``file_name``, ``line_no`` and ``line``. Each header is reduced to
the required column positions and joined to its file's lines on a key salted by line block, so a
large delivery is parsed by many tasks while a small one stays in a single task.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    inline,
    inline_outer,
    lit,
    map_from_entries,
    min_by,
    pmod,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from aislecast.functions.keys import series_key
from aislecast.functions.text import (
    field_at,
    parse_iso_date,
    plain_number,
    split_fields,
    parse_integer,
)
from aislecast.operators.history import DAY_PREFIX
from aislecast.operators.skew import estimate_partition_count
from aislecast.schema import HIERARCHY_IDS, SERIES_KEY
from aislecast.sources import validation
from aislecast.sources.validation import (
    CALENDAR_FILE,
    PRICES_FILE,
    REQUIRED_COLUMNS,
    SALES_FILE,
)
from aislecast.storage import checkpoint

DELIVERY_KEY = "delivery_id"
LINES_PER_BLOCK = 256


class IngestResult(NamedTuple):
    """Long-format sales from accepted deliveries, and the reason for each rejected delivery."""

    sales: DataFrame
    rejections: DataFrame


class DeliveryLoader:
    """Validates and loads the deliveries in ``lines``. Headers are parsed once, up front."""

    def __init__(self, lines: DataFrame):
        block = floor(col("line_no") / LINES_PER_BLOCK)
        self._lines = lines.withColumn(
            "salt", pmod(block, lit(estimate_partition_count(lines)))
        )
        max_salts = self._lines.groupBy(DELIVERY_KEY).agg(
            F.max("salt").alias("last_salt")
        )
        header = struct("file_name", split_fields(col("line")))
        headers = (
            lines.filter(
                (col("line_no") == 1) & col("file_name").isin(*REQUIRED_COLUMNS)
            )
            .groupBy(DELIVERY_KEY)
            .agg(map_from_entries(collect_set(header)).alias("headers"))
        )
        self._overview = checkpoint(max_salts.join(headers, DELIVERY_KEY, "left"))

    def sales_report(self) -> DataFrame:
        """Return the sales file's validation counts and first failed rule per delivery."""
        cells = self._records(
            SALES_FILE, _day_column_positions()["position"].alias("positions")
        ).select(
            DELIVERY_KEY,
            "fields",
            posexplode_outer("positions").alias("nth", "position"),
        )
        units = when(col("nth").isNull(), 0.0).otherwise(
            plain_number(_get_field("position"))
        )
        counts = cells.groupBy(DELIVERY_KEY).agg(
            count_if(coalesce("nth", lit(0)) == 0).alias("n_rows"),
            *validation.count_invalid_cells(units),
        )
        return self._report(
            SALES_FILE,
            counts,
            size(_day_column_positions()).alias("day_columns"),
            no_day_columns=col("day_columns") == 0,
            null_cells=col("null_cells") > 0,
            negative_cells=col("negative_cells") > 0,
        )

    def calendar_report(self) -> DataFrame:
        """Return the calendar file's validation counts and first failed rule per delivery."""
        counts = (
            self._records(CALENDAR_FILE, *_header_positions("d"))
            .groupBy(DELIVERY_KEY)
            .agg(
                count("*").alias("n_rows"),
                *validation.count_duplicate_day_labels(_get_field("d"), col("d") > 0),
            )
        )
        return self._report(
            CALENDAR_FILE, counts, repeated_days=col("repeated_days") > 0
        )

    def price_report(self) -> DataFrame:
        """Return the price file's validation counts and first failed rule per delivery."""
        price = plain_number(_get_field("sell_price"))
        counts = (
            self._records(PRICES_FILE, *_header_positions("sell_price"))
            .groupBy(DELIVERY_KEY)
            .agg(
                count("*").alias("n_rows"),
                count_if((col("sell_price") > 0) & price.isNull()).alias("null_prices"),
                *validation.count_invalid_prices(price),
            )
        )
        return self._report(
            PRICES_FILE, counts, nonpositive_prices=col("nonpositive_prices") > 0
        )

    def timeline_report(self) -> DataFrame:
        """Check that sales days map to consecutive dates, with the first failed rule per delivery.

        Each day column takes its date from the first calendar row with a matching label.
        """
        date = _get_field("date")
        label_dates = checkpoint(
            self._records(CALENDAR_FILE, *_header_positions("d", "date"))
            .groupBy(DELIVERY_KEY, _get_field("d").alias("d"))
            .agg(
                min_by(parse_iso_date(date), "line_no").alias("date"),
                count_if(validation.is_invalid_date(date)).alias("unreadable"),
            )
        )
        day_columns = self._headers(SALES_FILE).select(
            DELIVERY_KEY, inline_outer(_day_column_positions())
        )
        sales_date = when(col("position").isNotNull(), col("date"))
        n_columns = count("position")
        n_dated = count(sales_date)
        n_distinct = count_distinct(sales_date)
        span_days = coalesce(datediff(F.max(sales_date), F.min(sales_date)) + 1, lit(0))
        counts = day_columns.join(label_dates, [DELIVERY_KEY, "d"], "full").groupBy(
            DELIVERY_KEY
        )
        counts = counts.agg(
            n_columns.cast("int").alias("day_columns"),
            coalesce(F.sum("unreadable"), lit(0)).alias("unreadable_dates"),
            (n_columns - n_dated).cast("int").alias("undated_days"),
            F.min(sales_date).alias("first_date"),
            F.max(sales_date).alias("last_date"),
            (n_dated - n_distinct).cast("int").alias("repeated_dates"),
            (span_days - n_distinct).cast("int").alias("missing_dates"),
        )
        rule_failures = [
            when(col(rule) > 0, rule) for rule in validation.TIMELINE_RULES
        ]
        no_days_failure = when(col("day_columns") == 0, "no_day_columns")
        return counts.withColumn(
            "failed_rule", coalesce(no_days_failure, *rule_failures)
        )

    def take_in(self) -> IngestResult:
        """Accept or reject each delivery as a whole, validating sales, calendar, then prices."""
        reports = {
            SALES_FILE: self.sales_report(),
            CALENDAR_FILE: self.calendar_report(),
            PRICES_FILE: self.price_report(),
        }
        validation_results = [
            report.select(DELIVERY_KEY, "failed_rule").withColumns(
                {"turn": lit(check_order), "file_name": lit(file_name)}
            )
            for check_order, (file_name, report) in enumerate(reports.items())
        ]
        rejections = checkpoint(
            reduce(DataFrame.unionByName, validation_results)
            .filter(col("failed_rule").isNotNull())
            .groupBy(DELIVERY_KEY)
            .agg(F.min(struct("turn", "file_name", "failed_rule")).alias("first"))
            .select(DELIVERY_KEY, "first.file_name", "first.failed_rule")
        )
        return IngestResult(self._long_sales(rejections), rejections)

    def _long_sales(self, rejections: DataFrame) -> DataFrame:
        """Unpivot the accepted deliveries to one row per sales line and day column.

        Dates are looked up once per day column in the header rather than once per cell.
        """
        calendars = self._records(
            CALENDAR_FILE, *_header_positions("d", "date", "wm_yr_wk")
        ).select(
            DELIVERY_KEY,
            _get_field("d").alias("d"),
            parse_iso_date(_get_field("date")).alias("date"),
            parse_integer(_get_field("wm_yr_wk")).alias("wm_yr_wk"),
        )
        layouts = (
            self._headers(SALES_FILE)
            .join(rejections, DELIVERY_KEY, "left_anti")
            .select(
                DELIVERY_KEY,
                "last_salt",
                *_header_positions(*HIERARCHY_IDS),
                inline(_day_column_positions()),
            )
            .join(calendars.distinct(), [DELIVERY_KEY, "d"], "left")
            .groupBy(DELIVERY_KEY, "last_salt", *HIERARCHY_IDS)
            .agg(
                collect_list(struct("d", "position", "date", "wm_yr_wk")).alias("days")
            )
        )
        units = F.abs(plain_number(_get_field("position"))).alias("units")
        id_columns = [SERIES_KEY, "dept_id", "cat_id", "state_id"]
        return (
            self._split_lines(SALES_FILE, layouts)
            .withColumns({name: _get_field(name) for name in HIERARCHY_IDS})
            .select("*", series_key())
            .select("*", inline("days"))
            .select(
                DELIVERY_KEY, "line_no", "d", *id_columns, units, "date", "wm_yr_wk"
            )
        )

    def _headers(self, file_name: str) -> DataFrame:
        """Return a file's column ``names`` per delivery; an empty array if the file is missing."""
        names = coalesce(col("headers")[file_name], array().cast("array<string>"))
        return self._overview.select(DELIVERY_KEY, "last_salt", names.alias("names"))

    def _records(self, file_name: str, *layout_columns: Column) -> DataFrame:
        """Return a file's parsed lines with the ``layout_columns`` derived from its header."""
        layouts = self._headers(file_name).select(
            DELIVERY_KEY, "last_salt", *layout_columns
        )
        return self._split_lines(file_name, layouts)

    def _split_lines(self, file_name: str, layouts: DataFrame) -> DataFrame:
        """Join each non-empty data line to its delivery's layout and split it into ``fields``."""
        data_lines = self._lines.filter(
            (col("file_name") == file_name) & (col("line_no") > 1) & (col("line") != "")
        )
        salted_layouts = layouts.withColumn(
            "salt", explode(sequence(lit(0), "last_salt"))
        )
        joined = data_lines.join(salted_layouts.hint("merge"), [DELIVERY_KEY, "salt"])
        return joined.withColumn("fields", split_fields(col("line")))

    def _report(
        self,
        file_name: str,
        counts: DataFrame,
        *header_metrics: Column,
        **rules: Column
    ) -> DataFrame:
        """Join ``header_metrics`` to ``counts`` and add the name of the first failed rule."""
        n_missing = size(array_except(lit(list(REQUIRED_COLUMNS[file_name])), "names"))
        ordered_rules = {"missing_columns": col("missing_columns") > 0, **rules}
        failed_rule = coalesce(
            *[when(is_violated, rule) for rule, is_violated in ordered_rules.items()]
        )
        return (
            self._headers(file_name)
            .select(DELIVERY_KEY, n_missing.alias("missing_columns"), *header_metrics)
            .join(counts, DELIVERY_KEY, "left")
            .fillna(0)
            .withColumn("failed_rule", failed_rule)
        )


def _day_column_positions() -> Column:
    """Return the label ``d`` and first ``position`` of each distinct day column in a header."""
    labels = array_distinct(F.filter("names", lambda name: name.startswith(DAY_PREFIX)))
    return transform(
        labels,
        lambda d: struct(d.alias("d"), array_position("names", d).alias("position")),
    )


def _header_positions(*names: str) -> list[Column]:
    """Return the 1-based header position of each column in ``names``, or 0 if it is missing."""
    return [array_position("names", name).alias(name) for name in names]


def _get_field(position_column: str) -> Column:
    return field_at(col("fields"), col(position_column))
