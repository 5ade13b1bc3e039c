"""A probabilistic classifier over categorical features, with per-group offsets for a high-cardinality column.

Feature hashing followed by regularized logistic regression keeps the model size fixed regardless of which values
occur. A column with millions of distinct values, such as the referrer, doesn't fit in the hash space. Each of its
values gets an offset in a lookup table instead, fitted to the regression's residuals and shrunk towards 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.functions.logic import coalesce_zero
from vouchlens.operators.frames import (
    repartition_deterministically,
    literal_rows,
    union_all,
)
from vouchlens.operators.lookup import lookup
from vouchlens.sources.filesystem import join
from vouchlens.sources.scratch import Workspace

HASH_BUCKETS = 2**14

# The inverse variance of the prior on every coefficient and offset, in log-odds.
PRIOR_PRECISION = 8.0

# Distributed floating-point sums vary slightly between runs, so scores are rounded to keep them reproducible.
SCORE_DIGITS = 6

_REGRESSION, _OFFSETS = "regression", "offsets"


@dataclass(frozen=True)
class Classifier:
    """Predicts the boolean column `label` from string or boolean `features` and an optional string `group` column."""

    features: Sequence[str]
    group: str | None = None

    def train(self, examples: DataFrame, model_dir: str) -> SavedModel:
        """Fit the model on labelled rows, save it to the new directory `model_dir`, and return the reloaded model."""
        self._fit_regression(examples).save(join(model_dir, _REGRESSION))
        model = self.load(model_dir)
        if self.group:
            probability = _sigmoid(F.col("margin"))
            residual_sum = F.sum(F.col("label").cast("double") - probability)
            offset = residual_sum / (
                F.sum(probability * (1 - probability)) + PRIOR_PRECISION
            )
            offsets = (
                model.with_margin(examples)
                .groupBy(self.group)
                .agg(offset.alias("offset"))
            )
            offsets.write.parquet(model.offsets_path)
        return model

    def load(self, model_dir: str) -> SavedModel:
        """Load a model saved by `train`."""
        return SavedModel(
            PipelineModel.load(join(model_dir, _REGRESSION)),
            self.group,
            join(model_dir, _OFFSETS),
        )

    def _fit_regression(self, examples: DataFrame) -> PipelineModel:
        """Fit on distinct feature and label combinations weighted by row count, so the input is scanned only once."""
        spark = examples.sparkSession
        with Workspace(spark) as workspace:
            counts = examples.groupBy(
                *self.features, F.col("label").cast("double").alias("label")
            ).count()
            weighted = workspace.store(counts, examples=coalesce_zero(F.sum("count")))
            # Add-one smoothing keeps the model well defined when one or both labels are absent.
            smoothing = literal_rows(
                spark, [(0.0, 1), (1.0, 1)], "label double, count bigint"
            )
            hasher = FeatureHasher(
                inputCols=list(self.features),
                outputCol="features",
                numFeatures=HASH_BUCKETS,
            )
            regression = LogisticRegression(
                weightCol="count",
                regParam=PRIOR_PRECISION / (weighted.metrics["examples"] + 2),
                standardization=False,
                tol=1e-5,
            )
            training = repartition_deterministically(
                union_all([weighted.frame, smoothing]), weighted.rows
            )
            return Pipeline(stages=[hasher, regression]).fit(training)


@dataclass(frozen=True)
class SavedModel:
    """A trained classifier loaded from its model directory."""

    regression: PipelineModel
    group: str | None
    offsets_path: str

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add `margin`, the log-odds of a true label before the group offset is applied."""
        margin = vector_to_array(F.col("rawPrediction"))[1]
        return self.regression.transform(df).select(*df.columns, margin.alias("margin"))

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the predicted probability that the label is true."""
        scored = self.with_margin(df)
        margin = F.col("margin")
        if self.group:
            reader = df.sparkSession.read.schema(f"{self.group} string, offset double")
            scored = lookup(scored, reader.parquet(self.offsets_path), self.group)
            margin = margin + coalesce_zero("offset")
        return scored.select(
            *df.columns, F.round(_sigmoid(margin), SCORE_DIGITS).alias("score")
        )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
