"""Training, scoring and persistence for supervised models.

Training rows have a ``race_date``, a ``label``, numeric input columns and a ``baseline``: the
prediction without a model, expressed as log odds for probabilities. The linear families use the
baseline as an offset, so their predictions stay close to it when there is little training data.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.models.logistic import BatchedLogisticRegression
from formbook.models.matrices import pack_matrices, compute_packed_moments
from formbook.storage.files import VersionLog

_LINEAR_FAMILIES = {"linear": "gaussian", "logistic": "binomial"}
_TREE_FAMILIES = {
    "boosted_trees": (GBTClassifier, GBTClassificationModel),
    "random_forest": (RandomForestClassifier, RandomForestClassificationModel),
}
_SEED = 7
_MIN_PROBABILITY = 1e-6


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def clamp_probability(probability: Column) -> Column:
    """Clamp a probability so that it lies strictly between 0 and 1."""
    return clamp(probability, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)


def log_odds(probability: Column) -> Column:
    """Convert a probability to log odds, the scale used for ``baseline``."""
    return -F.log(1 / clamp_probability(probability) - 1)


@dataclass(frozen=True)
class ModelSpec:
    """A model family and its hyperparameters.

    ``linear`` and ``logistic`` take ``prior_rows``, the strength of the ridge penalty as a number
    of rows. ``boosted_trees`` and ``random_forest`` take the parameters of their MLlib classifiers.
    """

    family: str
    settings: Mapping[str, float] = field(default_factory=dict)

    def __str__(self) -> str:
        return (
            f"{self.family}({', '.join(f'{k}={v}' for k, v in self.settings.items())})"
        )

    def estimator(
        self, row_count: int, scales: Mapping[str, Sequence[float]] | None = None
    ) -> Estimator:
        """Build the MLlib estimator for ``row_count`` rows. Only ``logistic`` uses ``scales``."""
        if self.family in _TREE_FAMILIES:
            return _TREE_FAMILIES[self.family][0](seed=_SEED, **self.settings)
        family = _LINEAR_FAMILIES[self.family]
        reg_param = self.settings["prior_rows"] / row_count
        if self.family == "logistic":
            return BatchedLogisticRegression(reg_param, scales)
        return GeneralizedLinearRegression(
            family=family, offsetCol="baseline", regParam=reg_param
        )


@dataclass(frozen=True)
class FittedModel:
    """A trained model and the metadata needed for scoring.

    Attributes:
        recipe: The model family and hyperparameters used for training.
        scales: The training mean and standard deviation of each input column, in feature order.
            Missing values are imputed with the mean.
        train_through: The training cutoff date, inclusive.
        predictor: The MLlib model, or None if the training set was empty or, for a classifier,
            contained only one class.
    """

    recipe: ModelSpec
    scales: Mapping[str, Sequence[float]]
    train_through: date
    predictor: Model | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        input_cols: Sequence[str],
        spec: ModelSpec,
        train_through: date,
    ) -> "FittedModel":
        """Fit the feature scaling and the predictor on rows dated up to ``train_through``."""
        train_df = df.filter(F.col("race_date") <= train_through)
        if spec.family == "logistic":
            with _persist_on_disk(
                pack_matrices(train_df.select("label", "baseline", *input_cols))
            ) as examples:
                row_count, moments = compute_packed_moments(examples)
                scales, (_, label_stddev) = (
                    _scales(input_cols, moments),
                    moments["label"],
                )
                if not label_stddev:
                    return cls(spec, scales, train_through, None)
                predictor = spec.estimator(row_count, scales).fit(examples)
            return cls(spec, scales, train_through, predictor)

        moments = (
            F.array(F.avg(name), F.stddev_pop(name)) for name in ("label", *input_cols)
        )
        row_count, (_, label_stddev), *input_moments = train_df.agg(
            F.count("*"), *moments
        ).first()
        scales = _scales(input_cols, dict(zip(input_cols, input_moments)))
        if not row_count or (spec.family != "linear" and not label_stddev):
            return cls(spec, scales, train_through, None)

        with _persist_on_disk(
            train_df.select("label", "baseline", _assemble_features(scales))
        ) as examples:
            predictor = spec.estimator(row_count).fit(examples)
        # Copying a random forest drops its training summary, otherwise serialized with every task.
        return cls(spec, scales, train_through, predictor.copy())

    def predict(self, df: DataFrame, output_col: str, untrained: Column) -> DataFrame:
        """Add predictions as ``output_col``, falling back to ``untrained`` without a predictor."""
        if self.predictor is None:
            return df.withColumn(output_col, untrained.cast("double"))
        scored_df = self.predictor.transform(
            df.select("*", _assemble_features(self.scales))
        )
        is_tree_model = self.recipe.family in _TREE_FAMILIES
        prediction = (
            vector_to_array(F.col("probability"))[1]
            if is_tree_model
            else F.col("prediction")
        )
        return scored_df.select(*df.columns, prediction.alias(output_col))

    def save(self, spark: SparkSession, model_dir: str, **metadata: str) -> None:
        """Publish the model and metadata as a new version in ``model_dir``, keeping older ones."""
        predictor_path = None
        if self.predictor is not None:
            predictor_path = f"predictors/{uuid.uuid4().hex}"
            self.predictor.save(f"{model_dir}/{predictor_path}")
        manifest = {
            "recipe": asdict(self.recipe),
            "features": self.scales,
            "train_through": self.train_through.isoformat(),
            "predictor": predictor_path,
            **metadata,
        }
        version_log = VersionLog(spark, model_dir)
        version_log.publish(manifest, after=version_log.latest())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FittedModel | None":
        """Load the latest model version from ``model_dir``, or return None if there is none."""
        manifest = VersionLog(spark, model_dir).latest()
        if manifest is None:
            return None
        spec = ModelSpec(**manifest["recipe"])
        predictor = None
        if manifest["predictor"]:
            _, model_class = _TREE_FAMILIES.get(
                spec.family,
                (GeneralizedLinearRegression, GeneralizedLinearRegressionModel),
            )
            predictor = model_class.load(f"{model_dir}/{manifest['predictor']}")
        return cls(
            spec,
            manifest["features"],
            date.fromisoformat(manifest["train_through"]),
            predictor,
        )


@contextmanager
def _persist_on_disk(examples: DataFrame) -> Iterator[DataFrame]:
    # Use disk only: each pass is a sequential scan, and tree models need the memory for binned data.
    examples.persist(StorageLevel.DISK_ONLY)
    try:
        yield examples
    finally:
        examples.unpersist()


def _scales(
    input_cols: Sequence[str], moments: Mapping[str, Sequence[float | None]]
) -> dict[str, tuple[float, float]]:
    # A zero-variance input gets zero weight regardless of its scale, so defaulting to 1.0 is safe.
    return {
        name: (moments[name][0] or 0.0, moments[name][1] or 1.0) for name in input_cols
    }


def _standardize_inputs(scales: Mapping[str, Sequence[float]]) -> list[Column]:
    return [
        F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0)).alias(name)
        for name, (mean, stddev) in scales.items()
    ]


def _assemble_features(scales: Mapping[str, Sequence[float]]) -> Column:
    return array_to_vector(F.array(*_standardize_inputs(scales))).alias("features")
