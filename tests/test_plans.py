"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from aislecast.queries import accuracy, finance
from tests.support import get_physical_plan


def _name(job) -> str:
    return job.__name__


def test_pricing_prunes_scans_to_forecast_days_and_weeks(spark, small):
    plan = get_physical_plan(finance.financial_translation(spark, small))
    assert "d_373#" in plan and "d_1#" not in plan
    assert re.search(r"wm_yr_wk#\d+L >= \d+", plan)


def test_costliest_series_applies_limit_before_shuffle(spark, small):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(finance.costliest_series(spark, small)),
    )


@pytest.mark.parametrize(
    "job", [finance.financial_translation, accuracy.rmsse_scorecard], ids=_name
)
def test_forecast_rows_are_shuffled_once(spark, small, job):
    plan_lines = get_physical_plan(job(spark, small)).splitlines()
    scan_index = next(
        i for i, line in enumerate(plan_lines) if "FileScan parquet [run_name" in line
    )
    assert (
        sum(
            "Exchange" in line and "item_store" in line
            for line in plan_lines[:scan_index]
        )
        == 1
    )
