"""Tests for profiling jobs with approximate or non-unique results, using exact references."""

import numpy as np
import pytest

from aislecast.models.clustering import cluster_profiles, weekday_profiles
from aislecast.queries import features_sql, profiles, profiles_sql
from tests.support import assert_near_quantile, make_history, run_sql, to_pandas


def test_feature_profile_has_exact_moments_and_approximate_quantiles(spark, folder):
    matrix = run_sql(features_sql.FEATURE_MATRIX, folder).to_pandas()
    in_holdout = matrix.date.isin(sorted(set(matrix.date))[-28:])
    rows = profiles.feature_profile(spark, folder).collect()
    assert len(rows) == 32
    for row in rows:
        values = matrix[row.feature][in_holdout == (row["split"] == "test")]
        assert (row.n_values, row.n_nulls) == (values.count(), values.isna().sum())
        assert [row.mean, row.stddev] == pytest.approx(
            [values.mean(), values.std()], rel=1e-9
        )
        for name in ("p05", "p50", "p95"):
            assert_near_quantile(row[name], values.dropna(), int(name[1:]) / 100)


def test_approx_selling_range_is_close_to_exact_counts(spark, folder):
    key_columns = ["level", "member", "wm_yr_wk"]
    result = to_pandas(profiles.approx_selling_range(spark, folder), key_columns)
    exact = run_sql(profiles_sql.EXACT_ASSORTMENT_PROFILE, folder).to_pandas()
    exact = exact.sort_values(key_columns, ignore_index=True)
    np.testing.assert_allclose(
        result.pop("selling_items"), exact.pop("selling_items"), rtol=0.05
    )
    assert result.equals(exact)


def test_clusters_are_compact_and_assign_series_to_nearest_centroid(spark, folder):
    result = to_pandas(profiles.series_clusters(spark, folder))
    vectors = np.stack(result.profile)
    centroids = np.array(
        [vectors[result.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(vectors.sum(axis=1), 1)
    np.testing.assert_array_equal(distances.argmin(axis=1), result.cluster)
    np.testing.assert_allclose(distances.min(axis=1), result.distance, atol=1e-12)
    assert result.distance.sum() <= 0.6 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    monday_sales = [2, 0, 0, 0, 0, 0, 0]
    weekend_sales = [0, 0, 0, 0, 0, 1, 3]
    history = make_history(
        spark, {"A": monday_sales, "B": monday_sales, "C": weekend_sales, "D": [0] * 7}
    )
    result = to_pandas(cluster_profiles(weekday_profiles(history)), ["item_store"])
    assert result.profile[2].tolist() == [0, 0, 0, 0, 0, 0.25, 0.75]
    assert result.cluster[0] == result.cluster[1] != result.cluster[2]
    assert result.distance.tolist() == [0, 0, 0]
