"""Linear models fitted with MLlib and scored with plain column expressions.

This keeps scoring within Spark's generated code, and a saved model is one small JSON file that lists its features.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.sources import files

# Log odds beyond this are effectively certain. Without clipping, single-class training data gives an infinite intercept.
_MAX_LOG_ODDS = 30.0


def is_finite(value: Column) -> Column:
    """Return whether a number is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


@dataclass(frozen=True)
class LinearModel:
    """An intercept and feature weights, keyed by each feature's SQL expression."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the linear predictor for each row, falling back to the intercept if it is null or not finite."""
        terms = "".join(
            f" + {weight!r}D * ({feature})" for feature, weight in self.weights.items()
        )
        raw_score = F.expr(f"{self.intercept!r}D{terms}")
        return F.when(is_finite(raw_score), raw_score).otherwise(self.intercept)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.create_text_atomically(
            spark, files.qualify_path(spark, path), json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by `save`."""
        return cls(**json.loads(files.read_text(spark, str(path))))


# Fallback for an empty training set.
ZERO_MODEL = LinearModel(0.0, {})


def _build_training_set(
    df: DataFrame, features: Sequence[str], label: str, weight: str
) -> DataFrame:
    feature_exprs = [f"double({feature})" for feature in features]
    valid_df = df.filter(
        is_finite(F.expr(" + ".join([*feature_exprs, f"double({label})"])))
    )
    vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    return valid_df.select(
        vector.alias("features"),
        F.expr(f"double({label}) AS label"),
        F.expr(f"double({weight}) AS weight"),
    )


def fit_ridge_regression(
    df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> LinearModel:
    """Fit a ridge regression from sufficient statistics aggregated in a single pass."""
    train_df = _build_training_set(df, features, label, "1")
    if train_df.isEmpty():
        return ZERO_MODEL
    fitted = GeneralizedLinearRegression(regParam=penalty).fit(train_df)
    return LinearModel(
        fitted.intercept,
        dict(zip(features, fitted.coefficients.toArray().tolist(), strict=True)),
    )


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: str, weight: str, penalty: float
) -> LinearModel:
    """Fit a logistic regression for a boolean `label`, counting each row as `weight` examples."""
    train_df = _build_training_set(df, features, label, weight)
    if train_df.isEmpty():
        return ZERO_MODEL
    fitted = LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=25, tol=1e-3
    ).fit(train_df)
    intercept = max(-_MAX_LOG_ODDS, min(fitted.intercept, _MAX_LOG_ODDS))
    return LinearModel(
        intercept,
        dict(zip(features, fitted.coefficients.toArray().tolist(), strict=True)),
    )
