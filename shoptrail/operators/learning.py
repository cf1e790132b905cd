"""Column-based wrappers for MLlib estimators, with fallbacks for insufficient data."""

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from shoptrail.sources.scratch import materialize

_REGULARIZATION = 0.001
_TOLERANCE = 1e-4
_DIGITS = 6


def fit_probability(
    training: DataFrame, features: Mapping[str, Column], label_col: str
) -> Column:
    """Fit a logistic regression on the boolean ``label_col`` and return a probability column.

    Falls back to the smoothed positive rate if the training data lacks either class.
    """
    examples = materialize(
        training.select(
            array(*features.values()).cast("array<double>").alias("features"),
            col(label_col).cast("double").alias("label"),
        )
    )
    total, positive = examples.select(count("*"), count_if(col("label") > 0)).first()
    if positive in (0, total):
        return lit((positive + 1) / (total + 2))
    estimator = LogisticRegression(regParam=_REGULARIZATION, tol=_TOLERANCE)
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    # Round so that floating-point summation order across tasks does not affect the scores.
    intercept, *weights = (
        round(float(w), _DIGITS) for w in (model.intercept, *model.coefficients)
    )
    terms = [weight * value for weight, value in zip(weights, features.values())]
    return 1 / (1 + exp(-sum(terms, lit(intercept))))


class KMeansClustering:
    """K-means over the array column ``vector``, keeping the best of ``num_runs`` seeded runs."""

    def __init__(
        self,
        points: DataFrame,
        num_clusters: int,
        num_runs: int = 1,
        iterations: int = 20,
        weight: str | None = None,
    ):
        self._model: KMeansModel | None = None
        if num_clusters < 2 or points.isEmpty():
            return
        examples = points.select(
            array_to_vector("vector").alias("features"),
            (col(weight) if weight else lit(1)).alias("weight"),
        )
        lowest_cost = math.inf
        kmeans = KMeans(k=num_clusters, maxIter=iterations, weightCol="weight")
        for seed in range(num_runs):
            model = kmeans.setSeed(seed).fit(examples)
            if model.summary.trainingCost < lowest_cost:
                self._model = model
                lowest_cost = model.summary.trainingCost

    def centres(self) -> list:
        """Return the cluster centroids, or an empty list if no model was fitted."""
        return self._model.clusterCenters() if self._model else []

    def assign(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add the index of each point's nearest centroid as ``output_col``."""
        if not self._model:
            return points.withColumn(output_col, lit(0))
        assigned = self._model.transform(
            points.withColumn("features", array_to_vector("vector"))
        )
        return assigned.select(*points.columns, col("prediction").alias(output_col))
