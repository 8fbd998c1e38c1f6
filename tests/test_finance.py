"""Tests for revenue and the asymmetric cost of forecast errors."""

import numpy as np
import pytest
from aislecast.queries.finance import cost_optimal_scaling
from tests.support import day, make_frame, select


@pytest.fixture(scope="module")
def rows(spark):
    return make_frame(
        spark,
        [
            ("A", day(3), 5, 3.0, None),
            ("A", day(1), 2, 3.0, None),
            ("A", day(2), 4, 6.0, 2.0),
            ("B", day(1), 1, 1.5, 4.0),
        ],
        "item_store string, date date, units long, forecast double, sell_price double",
    )


def test_scaling_factor_minimizes_cost(spark, folder):
    groups = select("FROM matched", folder).groupby(["run_name", "dept_id"])
    results = cost_optimal_scaling(spark, folder).collect()
    assert len(results) == len(groups)
    for result in results:
        group = groups.get_group((result.run_name, result.dept_id))
        breakpoints = (group.units / group.forecast)[group.forecast > 0]
        errors = (
            np.outer([1, result.factor, 0, *breakpoints], group.forecast)
            - group.units.to_numpy()
        )
        costs = np.maximum(0.25 * errors, -errors) @ group.sell_price.to_numpy()
        assert result.factor >= 0
        assert result.cost_before == pytest.approx(costs[0], abs=1e-9)
        assert [result.cost_after] * 2 == pytest.approx(
            [costs[1], costs.min()], abs=1e-9
        )
