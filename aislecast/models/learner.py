"""The base learner interface, a seasonal naive baseline and an adapter for MLlib regressors."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, PipelineModel, Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit

from aislecast.errors import NotTrainedError
from aislecast.operators.features import MODEL_FEATURES
from aislecast.storage import checkpoint

# Sentinel for regressors that do not accept nulls. All real feature values are non-negative.
_MISSING_FILL_VALUE = -1.0


class Learner(Estimator):
    """Base estimator whose model reads ``features`` and adds a non-negative ``forecast`` column."""

    def __init__(self, features: Sequence[str] = MODEL_FEATURES, target: str = "units"):
        super().__init__()
        self.features = tuple(features)
        self.target = target

    def with_features(self, extra_features: Sequence[str]) -> "Learner":
        """Return a copy with ``extra_features`` appended, unless it has a custom feature list."""
        learner = self.copy()
        if self.features == MODEL_FEATURES:
            learner.features = (*MODEL_FEATURES, *extra_features)
        return learner

    def transform(self, df: DataFrame) -> DataFrame:
        """Raise ``NotTrainedError``; only the model returned by ``fit`` can score."""
        raise NotTrainedError(
            f"fit the {type(self).__name__} and score with the returned model"
        )


class FormulaModel(Model):
    """A model defined by a single column expression."""

    def __init__(self, formula: Column):
        super().__init__()
        self.formula = formula

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("forecast", self.formula.cast("double"))


class SeasonalNaive(Learner):
    """Baseline that uses a lag feature as the forecast."""

    def __init__(self, lag: str = "lag_28"):
        super().__init__([lag])

    def _fit(self, dataset: DataFrame) -> FormulaModel:
        return FormulaModel(col(self.features[0]))


class RegressorModel(Model):
    """A fitted MLlib regressor whose negative predictions are clipped to 0."""

    def __init__(self, pipeline: PipelineModel, features: Sequence[str]):
        super().__init__()
        self.pipeline = pipeline
        self.features = tuple(features)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.pipeline.transform(
            _with_imputed_features(dataset, self.features)
        )
        forecast = greatest("_prediction", lit(0.0)).alias("forecast")
        return scored_df.select(*dataset.drop("forecast").columns, forecast)


class Regressor(Learner):
    """Adapts any MLlib regressor, such as ``GBTRegressor``, to the learner interface.

    MLlib scans its input several times before caching, so the vectors are checkpointed first.
    """

    def __init__(
        self,
        regressor: Predictor,
        features: Sequence[str] = MODEL_FEATURES,
        target: str = "units",
    ):
        super().__init__(features, target)
        self.regressor = regressor

    def _fit(self, dataset: DataFrame) -> RegressorModel:
        input_cols = [f"_filled_{name}" for name in self.features]
        regressor = (
            self.regressor.copy().setFeaturesCol("_features").setLabelCol(self.target)
        )
        assembler = VectorAssembler(inputCols=input_cols, outputCol="_features")
        assembled_df = assembler.transform(
            _with_imputed_features(dataset, self.features)
        )
        param_values = {
            str(value).lower() for value in regressor.extractParamMap().values()
        }
        train_df = checkpoint(
            assembled_df.drop(
                *[c for c in assembled_df.columns if c.lower() not in param_values]
            )
        )
        model = regressor.setPredictionCol("_prediction").fit(train_df)
        return RegressorModel(PipelineModel([assembler, model]), self.features)


def _with_imputed_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {f"_filled_{c}": coalesce(c, lit(_MISSING_FILL_VALUE)) for c in features}
    )
