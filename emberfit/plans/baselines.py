"""Classical baseline classifiers, fitted on the training split and run on the validation split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberfit.classical.comparison import compare_baselines, fit_baseline
from emberfit.classical.neighbours import fit_nearest_neighbours
from emberfit.classical.perceptron import SCHEDULES
from emberfit.operators.scoring import select_binary_predictions
from emberfit.plans.tables import BIOPSY, DATASETS, read_labelled_splits
from emberfit.runtime import run_concurrently, union_all


def compare_classical_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all twelve baselines on the biopsy examples and compute accuracy and hard-label AUC.

    A neural network must beat the best baseline to justify its cost. Returns one row per classifier.
    """
    metrics = compare_baselines(
        *read_labelled_splits(spark, data_dir, "biopsy"), BIOPSY, "example_id"
    )
    return metrics.drop("false_positives", "false_negatives")


def decision_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the biopsy examples with a depth-5 decision tree, the most interpretable baseline.

    ``p1`` is the fraction of training rows in the example's leaf that belong to class 1.
    """
    return _select_predictions(_fit_and_predict(spark, data_dir, "decision_tree"))


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the biopsy examples with a random forest of ten depth-5 trees.

    Each split uses one random feature. Averaging trees trained on different bootstrap samples gives
    more stable probabilities than a single tree.
    """
    return _select_predictions(_fit_and_predict(spark, data_dir, "random_forest"))


def gaussian_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the biopsy examples with Gaussian naive Bayes.

    Features are assumed independent and normally distributed within each class. The model fits in
    one pass and needs no tuning, so it is the first baseline to try.
    """
    return _select_predictions(_fit_and_predict(spark, data_dir, "gaussian_nb"))


def linear_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the biopsy examples with linear discriminant analysis (LDA).

    Classes are modelled as Gaussians with a shared covariance matrix, which unlike naive Bayes
    accounts for correlated features. Predictions are null if the training covariance is singular.
    """
    return _select_predictions(_fit_and_predict(spark, data_dir, "linear_discriminant"))


def quadratic_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the biopsy examples with quadratic discriminant analysis (QDA).

    Per-class covariance matrices allow a nonlinear decision boundary, which helps when class
    variances differ. Predictions are null if any covariance matrix is singular.
    """
    return _select_predictions(
        _fit_and_predict(spark, data_dir, "quadratic_discriminant")
    )


def perceptron_solvers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the biopsy examples with a multilayer perceptron, trained once per solver.

    The hidden layers have five and two units. In a network this small, the solver matters as much
    as the architecture. Returns one row per solver and example.
    """

    def predict(solver: str) -> DataFrame:
        predictions = _select_predictions(
            _fit_and_predict(spark, data_dir, f"mlp_{solver}")
        )
        return predictions.select(F.lit(solver).alias("solver"), "*")

    return union_all(run_concurrently(spark, predict, list(SCHEDULES)))


def adaboost_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the biopsy examples with an AdaBoost ensemble of fifty decision stumps.

    ``margin`` ranges from -1 to 1 and measures how strongly the ensemble votes for class 1.
    """
    predictions = _fit_and_predict(spark, data_dir, "adaboost")
    return predictions.select("example_id", "label", "margin", "prediction")


def linear_svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the biopsy examples with a linear support vector machine (C = 0.025).

    Only the support vectors determine the decision boundary. A positive ``margin`` means class 1.
    """
    margin = F.get("margins", 0).alias("margin")
    predictions = _fit_and_predict(spark, data_dir, "linear_svm")
    return predictions.select("example_id", "label", margin, "prediction")


def rbf_svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the flower examples, which are not linearly separable, with an RBF-kernel SVM.

    The exact kernel would require all pairs of rows, so it is approximated from landmark points.
    Every row is still used for training.
    """
    predictions = _fit_and_predict(spark, data_dir, "rbf_svm", "flower")
    return predictions.select("example_id", "label", "prediction")


def nearest_neighbour_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the biopsy examples with exact k-nearest neighbours (k = 2).

    The neighbours are returned to explain each prediction. Distance ties resolve to the lower id,
    and tied votes to class 0.
    """
    return _classify_by_two_neighbours(spark, data_dir, slack=1.0).filter(
        F.col("first_id").isNotNull()
    )


def approximate_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``nearest_neighbour_classifier`` by searching fewer cells.

    This is faster on large or high-dimensional data. The distance to the second neighbour found is
    at most 1.5 times the distance to the true second neighbour.
    """
    return _classify_by_two_neighbours(spark, data_dir, slack=1.5)


def _fit_and_predict(
    spark: SparkSession, data_dir: str, name: str, dataset: str = "biopsy"
) -> DataFrame:
    train, validation = read_labelled_splits(spark, data_dir, dataset)
    return fit_baseline(name, train, DATASETS[dataset], "example_id")(validation)


def _select_predictions(predictions: DataFrame) -> DataFrame:
    return select_binary_predictions(predictions, "example_id", "label")


def _classify_by_two_neighbours(
    spark: SparkSession, data_dir: str, slack: float
) -> DataFrame:
    train, validation = read_labelled_splits(spark, data_dir, "biopsy")
    predictions = fit_nearest_neighbours(train, BIOPSY, "example_id", k=2, slack=slack)(
        validation
    )
    neighbour_cols = [
        F.get("neighbours", index)[field].alias(f"{ordinal}_{field}")
        for index, ordinal in enumerate(("first", "second"))
        for field in ("id", "distance")
    ]
    return predictions.select("example_id", "label", *neighbour_cols, "prediction")
