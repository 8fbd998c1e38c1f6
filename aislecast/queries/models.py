"""Model training jobs: holdout forecasts, tuning, explainability and scenario analysis."""

from dataclasses import replace
from itertools import product

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp

from aislecast.functions.arrays import array_literal
from aislecast.functions.measures import Penalties
from aislecast.models import experiments, launches, level_models, outlook
from aislecast.models.boosting import BoostedTrees
from aislecast.models.export import export_trees
from aislecast.models.intervals import coherent_intervals
from aislecast.models.learner import Learner, Regressor
from aislecast.models.linear import LinearTweedie
from aislecast.models.losses import Pinball, Tweedie
from aislecast.models.settings import BoostingSettings
from aislecast.operators import features
from aislecast.operators.feed import valid_reports, winners
from aislecast.schema import HIERARCHY_IDS, HORIZON_DAYS, SERIES_KEY
from aislecast.sources.tables import RetailTables
from aislecast.storage import checkpoint, new_work_folder

# The global model with fewer trees, for jobs that compare settings, cutoffs or scenarios.
EXPERIMENT_SETTINGS = BoostingSettings(n_rounds=120)

# Use a smaller model because a single store has far fewer training rows than the whole chain.
STORE_SETTINGS = BoostingSettings(
    n_rounds=40, learning_rate=0.1, max_leaves=8, max_depth=3, min_rows_per_leaf=30
)

# Launch features are nearly constant within a series, so there are few independent samples.
LAUNCH_SETTINGS = BoostingSettings(
    n_rounds=60, max_leaves=8, max_depth=3, min_rows_per_leaf=2000
)

QUANTILE_SETTINGS = BoostingSettings(
    Pinball(float(Penalties().service_level)), n_rounds=100, learning_rate=0.1
)

TUNING_POWERS = (1.1, 1.3, 1.5)
TUNING_LEAVES = (31, 63)

FEATURE_GROUPS = {
    "price": features.PRICE_FEATURES,
    "recent_sales": features.SALES_FEATURES,
    "hierarchy": features.ENCODING_FEATURES,
    "calendar": features.CALENDAR_FEATURES,
}


def tweedie_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout with a global Tweedie boosted-tree model trained on all series."""
    return _forecast_holdout(spark, data_dir, BoostedTrees())


def linear_tweedie_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout with a log-linear Tweedie regression."""
    return _forecast_holdout(spark, data_dir, LinearTweedie())


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout with an MLlib random forest, a squared-error baseline on the same features."""
    forest = RandomForestRegressor(
        maxDepth=8, maxBins=64, minInstancesPerNode=20, seed=42
    )
    return _forecast_holdout(spark, data_dir, Regressor(forest))


def quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the cost-optimal demand quantile for the holdout, with per-row asymmetric loss."""
    holdout_df = _forecast_holdout(spark, data_dir, BoostedTrees(QUANTILE_SETTINGS))
    return holdout_df.withColumn(
        "loss", Penalties().loss(col("forecast"), col("units"))
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the global model's features by total split gain."""
    tables = RetailTables(spark, data_dir)
    split = features.split_by_time(tables.features, last_date=tables.history.dates[-1])
    return BoostedTrees().fit(split.train).feature_importance(spark)


def model_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = BoostingSettings(max_depth=None),
) -> DataFrame:
    """Train the global model (no depth limit by default) and export its tree table to ``output``."""
    tables = RetailTables(spark, data_dir)
    split = features.split_by_time(tables.features, last_date=tables.history.dates[-1])
    ensemble = BoostedTrees(settings).fit(split.train).ensemble
    trees_df = export_trees(
        spark, ensemble, f"{output or new_work_folder(spark, 'model')}/trees"
    )
    return trees_df.drop("settings", "features")


def launch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the first 28 days of each newly listed series and join the actuals reported so far."""
    tables = RetailTables(spark, data_dir)
    reports_df = valid_reports(tables.feed, tables.calendar)
    unmatched_df = reports_df.join(
        tables.history.series.select(SERIES_KEY), SERIES_KEY, "left_anti"
    )
    actuals_df = checkpoint(winners(unmatched_df, *HIERARCHY_IDS))
    launches_df = launches.find_launches(actuals_df, tables.history, tables.prices)
    forecast_df = launches.forecast_launches(
        launches_df, tables.history, tables.calendar, tables.prices, LAUNCH_SETTINGS
    )
    forecast_df = forecast_df.join(
        actuals_df.select(SERIES_KEY, "date", "units"), [SERIES_KEY, "date"], "left"
    )
    return forecast_df.select(SERIES_KEY, "date", "days_on_sale", "units", "forecast")


def resumable_training(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: int = 50,
    stop_after: int = 250,
) -> DataFrame:
    """Train the global model, stop, resume from ``folder``, and return the learning curve."""
    tables = RetailTables(spark, data_dir)
    folder = folder or new_work_folder(spark, "model")
    learner = BoostedTrees()
    split = features.split_by_time(tables.features, last_date=tables.history.dates[-1])
    learner.fit_in_stages(split.train, folder, every, stop_after)
    model = learner.fit_in_stages(split.train, folder, every)
    eval_rounds = range(0, learner.settings.n_rounds + 1, every)
    return checkpoint(
        experiments.learning_curve(model, split.rows, split.cutoff, eval_rounds)
    )


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 28 days after the history recursively, using earlier predictions as inputs."""
    tables = RetailTables(spark, data_dir)
    forecast_df = outlook.forecast_ahead(
        tables.history,
        tables.calendar,
        tables.prices,
        BoostedTrees(EXPERIMENT_SETTINGS),
    )
    return forecast_df.select(
        SERIES_KEY, "date", "days_ahead", "lag_7", "lag_28", "roll_mean_7", "forecast"
    )


def price_scenario_forecast(
    spark: SparkSession, data_dir: str, factor: float = 0.9
) -> DataFrame:
    """Forecast the holdout with and without a price change (a 10% cut by default)."""
    tables = RetailTables(spark, data_dir)
    learner = BoostedTrees(EXPERIMENT_SETTINGS)
    return outlook.price_scenario(
        tables.history, tables.calendar, tables.prices, learner, factor
    )


def per_store_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout with a separate boosted-tree model per store."""
    tables = RetailTables(spark, data_dir)
    history = tables.history
    holdout_df = experiments.backtest_per_group(
        tables.features, "store_id", STORE_SETTINGS, history.dates[-1], history=history
    )
    return holdout_df.select(
        SERIES_KEY, "date", "store_id", "n_train", "units", "forecast"
    )


def model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search Tweedie power and tree size, validating on the 28 days before the holdout."""
    tables = RetailTables(spark, data_dir)
    param_grid = list(product(TUNING_POWERS, TUNING_LEAVES))
    candidates = [
        replace(
            EXPERIMENT_SETTINGS,
            loss=Tweedie(power),
            max_leaves=n,
            max_depth=n.bit_length(),
        )
        for power, n in param_grid
    ]
    trial_params = array_literal(
        [{"power": power, "max_leaves": leaves} for power, leaves in param_grid],
        "struct<power: decimal(2, 1), max_leaves: int>",
    )
    return (
        experiments.tune(tables.features, tables.history, candidates)
        .withColumn("candidate", trial_params[col("trial")])
        .select("candidate.*", "n_train", "mean_rmsse", "naive_rmsse", "chosen")
    )


def model_rolling_backtest(
    spark: SparkSession, data_dir: str, n_cutoffs: int = 3
) -> DataFrame:
    """Retrain the model at ``n_cutoffs`` successive cutoffs and score each series."""
    tables = RetailTables(spark, data_dir)
    trials = [
        experiments.Trial(n * HORIZON_DAYS, EXPERIMENT_SETTINGS)
        for n in range(1, n_cutoffs + 1)
    ]
    scores_df = experiments.backtest_trials(tables.features, tables.history, trials)
    return scores_df.drop("trial", "n_train")


def forecast_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the global model's holdout forecasts into a baseline times a factor per feature group."""
    tables = RetailTables(spark, data_dir)
    split = features.split_by_time(tables.features, last_date=tables.history.dates[-1])
    model = BoostedTrees().fit(split.train)
    contributions_df = model.explain(model.transform(split.test), FEATURE_GROUPS)
    factor_cols = [exp(group).alias(f"{group}_factor") for group in FEATURE_GROUPS]
    baseline_col = exp("base_score").alias("typical_forecast")
    return contributions_df.select(
        SERIES_KEY, "date", "units", "forecast", baseline_col, *factor_cols
    )


def coherent_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout demand quantiles at six hierarchy levels from the same joint scenarios."""
    tables = RetailTables(spark, data_dir)
    return coherent_intervals(tables.features, BoostedTrees(), tables.history.dates[-1])


def reconcile_min_trace_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-level model holdout forecasts before and after minimum-trace reconciliation."""
    tables = RetailTables(spark, data_dir)
    panel_df = features.build_feature_panel(
        tables.history, tables.calendar, tables.prices
    )
    cutoff = features.split_by_time(panel_df, last_date=tables.history.dates[-1]).cutoff
    level_forecasts = level_models.forecast_every_level(
        panel_df, cutoff, BoostingSettings()
    )
    return level_models.reconcile_by_covariance(level_forecasts)


def _forecast_holdout(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    tables = RetailTables(spark, data_dir)
    _, holdout_df = experiments.backtest(
        tables.features, learner, tables.history.dates[-1]
    )
    return holdout_df.select(SERIES_KEY, "date", "units", "forecast")
