"""Tests for the learner that wraps MLlib regressors."""

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, udf

from aislecast.models.learner import Regressor


def test_weighted_forest_computes_features_once(spark):
    udf_call_count = spark.sparkContext.accumulator(0)

    @udf("double")
    def compute_feature(row_id: int) -> float:
        udf_call_count.add(1)
        return float(row_id % 2)

    columns = {
        "x": compute_feature("id"),
        "units": col("id") % 4,
        "weight": col("id") % 4 + 1,
    }
    df = spark.range(200).withColumns(columns)
    forest = RandomForestRegressor(numTrees=2, bootstrap=False, weightCol="weight")
    model = Regressor(forest, ["x"]).fit(df)
    assert udf_call_count.value == 200
    forecasts = dict(model.transform(df).select("x", "forecast").collect())
    assert forecasts == pytest.approx({0: 6 / 4, 1: 14 / 6})
