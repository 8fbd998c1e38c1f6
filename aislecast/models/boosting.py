"""Boosted trees with a Tweedie, squared or quantile loss, as an MLlib estimator and model."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from aislecast.errors import NotTrainedError
from aislecast.functions.matrices import to_lists, to_matrix
from aislecast.models.ensemble import Ensemble
from aislecast.models.learner import Learner
from aislecast.models.settings import BoostingSettings
from aislecast.models.training import boost, build_feature_array
from aislecast.operators.features import MODEL_FEATURES
from aislecast.storage import exists, list_names, ship_package

_STAGE_PREFIX = "n_rounds="


class BoostedModel(Model):
    """A trained boosted tree model, including its settings and ordered feature names."""

    def __init__(self, ensemble: Ensemble):
        super().__init__()
        self.ensemble = ensemble

    @property
    def features(self) -> tuple[str, ...]:
        """The feature column names, in training order."""
        return self.ensemble.features

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score_with_models(dataset, lit(0), [self])

    def staged_forecasts(self, df: DataFrame, stages: Sequence[int]) -> DataFrame:
        """Add a ``forecasts`` array with one forecast per tree count in ascending ``stages``."""
        ship_package(df.sparkSession)
        ensemble = self.ensemble

        @arrow_udf("array<double>")
        def predict_staged(features: pa.Array) -> pa.Array:
            return to_lists(ensemble.staged_forecasts(to_matrix(features), stages))

        return df.withColumn(
            "forecasts", predict_staged(build_feature_array(self.features))
        )

    def explain(self, df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
        """Add ``base_score`` and one column per feature group with its contribution to the score.

        If the groups cover all features, these columns sum to the row's raw score.
        """
        ship_package(df.sparkSession)
        ensemble = self.ensemble
        membership = np.array(
            [np.isin(self.features, names) for names in groups.values()]
        ).T
        leaf_effects = ensemble.leaf_effects(membership)
        n_groups = len(groups)

        @arrow_udf("array<double>")
        def compute_contributions(features: pa.Array) -> pa.Array:
            base_score, effects = ensemble.effects(
                to_matrix(features), leaf_effects, n_groups
            )
            return to_lists(
                np.column_stack([np.full(len(effects), base_score), effects])
            )

        names = ["base_score", *groups]
        explained_df = df.withColumn(
            "_parts", compute_contributions(build_feature_array(self.features))
        )
        columns = {name: col("_parts")[i] for i, name in enumerate(names)}
        return explained_df.withColumns(columns).drop("_parts")

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's total split gain, share of the overall gain, and rank."""
        gains = dict(zip(self.features, self.ensemble.gains().tolist()))
        total_gain = sum(gains.values()) or 1.0
        ranked = sorted(gains, key=lambda name: (-gains[name], name))
        return spark.createDataFrame(
            [
                (name, gains[name], gains[name] / total_gain, i + 1)
                for i, name in enumerate(ranked)
            ],
            "feature string, importance double, share double, position int",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single JSON document, overwriting any existing model."""
        json_df = spark.createDataFrame(pa.table({"value": [self.ensemble.to_json()]}))
        writer = json_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").text(path)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a :meth:`save` to ``path`` completed successfully."""
        return exists(spark, f"{path}/_SUCCESS")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        """Load the model saved at ``path``."""
        if not cls.is_saved(spark, path):
            raise NotTrainedError(f"no trained model has been saved at {path}")
        return cls(Ensemble.from_json(spark.read.text(path).first().value))


class BoostedTrees(Learner):
    """Trains one model on all rows. Null features are supported; null targets are skipped."""

    def __init__(
        self,
        settings: BoostingSettings = BoostingSettings(),
        features: Sequence[str] = MODEL_FEATURES,
        target: str = "units",
    ):
        super().__init__(features, target)
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> BoostedModel:
        return fit_models_jointly(
            dataset, lit(0), [self.settings], self.features, self.target
        )[0]

    def fit_in_stages(
        self,
        df: DataFrame,
        checkpoint_dir: str,
        every: int = 50,
        stop_after: int | None = None,
    ) -> BoostedModel:
        """Train like ``fit``, saving to ``checkpoint_dir`` every ``every`` trees and at the end.

        ``stop_after`` stops this run at that many trees. If the directory holds a checkpoint from
        an earlier run, even a failed one, training resumes from it and yields the same final model.
        """
        spark = df.sparkSession
        model = load_latest_stage(spark, checkpoint_dir) or BoostedModel(
            Ensemble(self.settings, self.features)
        )
        if (model.ensemble.settings, model.features) != (self.settings, self.features):
            raise ValueError(
                f"{checkpoint_dir} holds a model with other settings or features"
            )
        last_round = min(stop_after or self.settings.n_rounds, self.settings.n_rounds)
        pending_stages = [
            n
            for n in (*range(every, last_round, every), last_round)
            if n > len(model.ensemble.trees)
        ]
        with closing(boost(df, self.target, lit(0), [model.ensemble])) as passes:
            ensemble = model.ensemble
            for n_trees in pending_stages:
                while len(ensemble.trees) < n_trees and (
                    pass_result := next(passes, None)
                ):
                    (ensemble,) = pass_result
                model = BoostedModel(ensemble.first(n_trees))
                model.save(spark, f"{checkpoint_dir}/{_STAGE_PREFIX}{n_trees}")
        return model


def load_latest_stage(spark: SparkSession, checkpoint_dir: str) -> BoostedModel | None:
    """Load the latest complete checkpoint saved by :meth:`BoostedTrees.fit_in_stages`, if any."""
    names = [
        name
        for name in list_names(spark, checkpoint_dir)
        if name.startswith(_STAGE_PREFIX)
    ]
    for name in sorted(names, key=lambda name: -int(name.removeprefix(_STAGE_PREFIX))):
        if BoostedModel.is_saved(spark, f"{checkpoint_dir}/{name}"):
            return BoostedModel.load(spark, f"{checkpoint_dir}/{name}")
    return None


def fit_models_jointly(
    df: DataFrame,
    segment: Column,
    settings: Sequence[BoostingSettings],
    features: Sequence[str] = MODEL_FEATURES,
    target: str = "units",
    learners: Sequence[Sequence[int]] | None = None,
) -> list[BoostedModel]:
    """Train one model per entry of ``settings``, sharing each pass over the data.

    ``segment`` is each row's index into ``settings``. If models share rows, ``learners`` lists
    the indices of the models that train on each segment. A model's rows may span any number of
    partitions, so one model can have far more data than the others.
    """
    untrained = [
        Ensemble(model_settings, tuple(features)) for model_settings in settings
    ]
    (trained,) = deque(boost(df, target, segment, untrained, learners), maxlen=1)
    return [BoostedModel(ensemble) for ensemble in trained]


def score_with_models(
    df: DataFrame, model: Column, models: Sequence[BoostedModel]
) -> DataFrame:
    """Add a ``forecast`` column, scoring each row with the model at index ``model``."""
    ship_package(df.sparkSession)
    broadcast_ensembles = df.sparkSession.sparkContext.broadcast(
        [m.ensemble for m in models]
    )

    @arrow_udf("double")
    def forecast(model_indices: pa.Array, features: pa.Array) -> pa.Array:
        indices = model_indices.to_numpy()
        matrix = to_matrix(features)
        forecasts = np.zeros(len(indices))
        for i in np.unique(indices):
            forecasts[indices == i] = broadcast_ensembles.value[i].forecast(
                matrix[indices == i]
            )
        return pa.array(forecasts)

    return df.withColumn(
        "forecast", forecast(model, build_feature_array(models[0].features))
    )
