"""Decision trees and random forests, trained with MLlib."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberfit.classical.decision import Classifier
from emberfit.functions.logits import predicted_class
from emberfit.specs import DenseSpec
from emberfit.training.linear import as_mllib_input

_PROBABILITY_ONLY_PARAMS = {
    "predictionCol": "",
    "rawPredictionCol": "",
    "probabilityCol": "_shares",
}


def fit_decision_tree(train: DataFrame, spec: DenseSpec, depth: int = 5) -> Classifier:
    """Fit a decision tree using Gini impurity. ``probabilities`` are the leaf's class proportions."""
    estimator = DecisionTreeClassifier(
        maxDepth=depth, seed=0, **_PROBABILITY_ONLY_PARAMS
    )
    return _as_classifier(estimator.fit(as_mllib_input(train, spec.classes)))


def fit_random_forest(
    train: DataFrame,
    spec: DenseSpec,
    trees: int = 10,
    depth: int = 5,
    features_per_split: int = 1,
    seed: int = 0,
) -> Classifier:
    """Fit trees on bootstrap samples. ``probabilities`` are the mean leaf class proportions."""
    estimator = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy=str(features_per_split),
        seed=seed,
        **_PROBABILITY_ONLY_PARAMS,
    )
    return _as_classifier(estimator.fit(as_mllib_input(train, spec.classes)))


def _as_classifier(model) -> Classifier:
    model.setFeaturesCol("_vector")

    def classify(examples: DataFrame) -> DataFrame:
        vectors = examples.withColumn("_vector", array_to_vector(F.col("features")))
        scored = model.transform(vectors)
        scored = scored.withColumn("probabilities", vector_to_array(F.col("_shares")))
        prediction = predicted_class(F.col("probabilities"))
        return scored.withColumn("prediction", prediction).drop("_vector", "_shares")

    return classify
