"""Logistic regression, fitted with MLlib and applied as a plain column expression."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, exp, lit

from cardloom.sources.files import StoragePath

REGULARIZATION = 0.01
MAX_ITERATIONS = 30
# Round the weights so that they don't depend on the summation order of the training rows.
WEIGHT_DECIMALS = 4

_MODEL_FILE = "risk_model.json"


@dataclass(frozen=True)
class RiskModel:
    """A model with one weight per feature column. Scoring needs no vectors, UDFs or MLlib."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> RiskModel:
        """Fit a model that predicts a boolean label from non-null numeric features.

        Unless both classes are present, return an intercept-only model of the smoothed base rate.
        """
        total, positives = df.agg(count("*"), count_if(label_col)).first()
        if positives in (0, total):
            return cls(math.log((positives + 1) / (total - positives + 1)), {})

        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        train_df = assembler.transform(df).withColumn(
            "label", col(label_col).cast("double")
        )
        model = LogisticRegression(regParam=REGULARIZATION, maxIter=MAX_ITERATIONS).fit(
            train_df
        )
        weights = model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist()
        return cls(
            round(model.intercept, WEIGHT_DECIMALS), dict(zip(feature_cols, weights))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        return cls(**json.loads((StoragePath(spark, path) / _MODEL_FILE).first_line()))

    def save(self, spark: SparkSession, path: str) -> None:
        (StoragePath(spark, path) / _MODEL_FILE).write_text(json.dumps(asdict(self)))

    def score(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def build_feature_columns(expressions: dict[str, Column]) -> list[Column]:
    """Cast each expression to a named double column, replacing nulls with 0."""
    return [
        coalesce(value.cast("double"), lit(0.0)).alias(name)
        for name, value in expressions.items()
    ]
