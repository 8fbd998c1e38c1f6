"""Cold-start forecasts for newly listed series, based on the sales of similar series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from aislecast.functions.arrays import sale_day_indices, array_sum
from aislecast.functions.keys import series_key
from aislecast.models.boosting import BoostedTrees
from aislecast.models.settings import BoostingSettings
from aislecast.operators.features import (
    add_calendar_features,
    add_price_features,
    build_price_panel,
    with_price_arrays,
)
from aislecast.operators.history import History
from aislecast.operators.skew import hash_salt, salted_join
from aislecast.schema import HIERARCHY_IDS, HORIZON_DAYS, SERIES_KEY
from aislecast.storage import checkpoint

# Each feature is the mean daily sales of other series with the same grouping keys.
PEER_KEYS = {
    "item_level": ("item_id",),
    "store_level": ("store_id",),
    "dept_level": ("dept_id",),
    "cell_level": ("store_id", "dept_id"),
}
LAUNCH_FEATURES = (*PEER_KEYS, "sell_price", "price_ratio", "dow", "has_event", "snap")
_N_FOLDS = 8


def find_launches(reports: DataFrame, history: History, prices: DataFrame) -> DataFrame:
    """Return the series in the deduplicated sales ``reports`` that have prices but no history.

    The ``launch`` date and hierarchy ids come from each series' earliest report.
    """
    earliest = F.min(struct(col("date").alias("launch"), *HIERARCHY_IDS)).alias(
        "earliest"
    )
    return (
        reports.groupBy(SERIES_KEY)
        .agg(earliest)
        .join(history.series.select(SERIES_KEY), SERIES_KEY, "left_anti")
        .join(prices.select(series_key()).distinct(), SERIES_KEY, "left_semi")
        .select(SERIES_KEY, "earliest.*")
    )


def forecast_launches(
    launches: DataFrame,
    history: History,
    calendar: DataFrame,
    prices: DataFrame,
    settings: BoostingSettings,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast the first ``horizon`` days of each launch, limited to dates in the calendar.

    The model trains on every existing series from its first sale onward, treating it as new:
    the features cover prices, the calendar and peer sales, but not the series' own sales.
    """
    first_sale = coalesce(get(sale_day_indices(col("units")), 0), lit(0))
    existing_df = history.series.withColumn("first_sale", first_sale)
    totals_df = existing_df.select(
        SERIES_KEY,
        *HIERARCHY_IDS,
        array_sum(col("units")).alias("sold"),
        (size("units") - col("first_sale")).alias("n_days"),
    )
    peer_levels_df = _with_peer_levels(
        checkpoint(totals_df.unionByName(launches, allowMissingColumns=True))
    )

    train_history = history.with_series(existing_df).by_series()
    train_history = train_history.with_series(
        train_history.series.join(
            peer_levels_df.select(SERIES_KEY, *PEER_KEYS).hint("merge"), SERIES_KEY
        )
    )
    on_sale_df = build_price_panel(with_price_arrays(train_history, prices)).filter(
        "day >= first_sale"
    )
    train_df = add_calendar_features(on_sale_df, calendar)
    model = BoostedTrees(settings, LAUNCH_FEATURES).fit(train_df)

    dates = posexplode(sequence("launch", col("launch") + (horizon - 1))).alias(
        "day", "date"
    )
    launch_days_df = peer_levels_df.select("*", dates).join(
        broadcast(calendar.select("date", "wm_yr_wk")), "date"
    )
    days_on_sale = (col("day") + 1).alias("days_on_sale")
    features_df = add_calendar_features(
        add_price_features(launch_days_df, prices), calendar
    )
    return model.transform(features_df).select(
        SERIES_KEY, "date", days_on_sale, "forecast"
    )


def _with_peer_levels(series: DataFrame) -> DataFrame:
    """Add the ``PEER_KEYS`` features as out-of-fold means.

    Leave-one-out means would leak the target: trees could infer a series' own sales from the
    difference to the group mean.
    """
    result_df = series = series.withColumn(
        "fold", pmod(xxhash64(SERIES_KEY), lit(_N_FOLDS))
    )
    out_of_fold_sums = [
        [F.sum(when(col("fold") != fold, col(name))) for name in ("sold", "n_days")]
        for fold in range(_N_FOLDS)
    ]
    out_of_fold_means = array(
        *[try_divide(units, n_days) for units, n_days in out_of_fold_sums]
    )
    for name, keys in PEER_KEYS.items():
        means_df = series.groupBy(*keys).agg(out_of_fold_means.alias(name))
        feature_df = salted_join(series, means_df, keys, hash_salt(series, SERIES_KEY))
        feature_df = feature_df.select(
            SERIES_KEY, get(name, col("fold").cast("int")).alias(name)
        )
        result_df = result_df.join(feature_df, SERIES_KEY, "left")
    return checkpoint(result_df)
