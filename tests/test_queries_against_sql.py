"""Compare the results of SQL-expressible queries with their DuckDB reference SQL."""

import pytest

from emberfit.plans import (
    baselines,
    baselines_sql,
    conversion,
    conversion_sql,
    evaluation,
    evaluation_sql,
    linear,
    linear_sql,
    preparation,
    preparation_sql,
    reading,
    reading_sql,
    scoring,
    scoring_sql,
)
from tests.support.compare import assert_same_rows

QUERY_SQL_PAIRS = [
    (conversion.convert_csv_to_tfrecords, conversion_sql.LABEL_LAST_RECORDS),
    (conversion.convert_regression_csv_to_tfrecords, conversion_sql.REGRESSION_RECORDS),
    (conversion.convert_libsvm_to_tfrecords, conversion_sql.STRICT_LIBSVM_RECORDS),
    (
        conversion.convert_label_first_csv_to_shards,
        conversion_sql.LABEL_FIRST_SHARD_RECORDS,
    ),
    (conversion.convert_libsvm_to_shards, conversion_sql.LENIENT_LIBSVM_SHARD_RECORDS),
    (reading.read_csv_with_defaults, reading_sql.CSV_WITH_DEFAULTS),
    (reading.read_libsvm_examples, reading_sql.LIBSVM_EXAMPLES),
    (reading.scan_file_patterns, reading_sql.CONCATENATED_LINES),
    (preparation.assemble_feature_vectors, preparation_sql.FEATURE_VECTORS),
    (preparation.conform_dense_examples, preparation_sql.CONFORMED_DENSE_EXAMPLES),
    (preparation.conform_sparse_examples, preparation_sql.CONFORMED_SPARSE_EXAMPLES),
    (preparation.sparse_to_coordinates, preparation_sql.COORDINATES),
    (preparation.one_hot_labels, preparation_sql.ONE_HOT_LABELS),
    (preparation.reshape_to_sequences, preparation_sql.SEQUENCE_STEPS),
    (preparation.resize_photos, preparation_sql.RESIZED_PHOTO_SUMS),
    (preparation.batch_normalize_features, preparation_sql.BATCH_NORMALIZED_FEATURES),
    (evaluation.classify_logits, evaluation_sql.CLASS_PROBABILITIES),
    (evaluation.top_named_classes, evaluation_sql.TOP_NAMED_CLASSES),
    (evaluation.accuracy_and_loss, evaluation_sql.ACCURACY_AND_LOSS),
    (evaluation.soft_cross_entropy, evaluation_sql.SOFT_CROSS_ENTROPY),
    (evaluation.mean_squared_error, evaluation_sql.MEAN_SQUARED_ERROR),
    (evaluation.roc_curve, evaluation_sql.ROC_CURVE),
    (evaluation.exact_auc, evaluation_sql.EXACT_AUC),
    (evaluation.bucketed_auc, evaluation_sql.BUCKETED_AUC),
    (evaluation.running_auc, evaluation_sql.RUNNING_AUC),
    (evaluation.hard_label_auc, evaluation_sql.HARD_LABEL_AUC),
    (evaluation.write_evaluation_event_logs, evaluation_sql.LOGGED_EVALUATIONS),
    (scoring.embed_sparse_features, scoring_sql.SPARSE_EMBEDDINGS),
    (scoring.score_large_sparse_model, scoring_sql.LARGE_SPARSE_MODEL_SCORES),
    (scoring.export_latest_checkpoint, scoring_sql.PUBLISHED_CHECKPOINTS),
    (linear.train_sparse_logistic, linear_sql.SPARSE_LOGISTIC_WEIGHTS),
    (linear.fit_line_and_export, linear_sql.FITTED_LINES),
    (linear.score_fitted_lines, linear_sql.LINE_PREDICTIONS),
    (baselines.gaussian_naive_bayes, baselines_sql.NAIVE_BAYES_POSTERIORS),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    expected = tables.sql(sql)
    result_df = query(spark, tables.folder)
    assert result_df.columns == expected.column_names
    assert expected.num_rows
    assert_same_rows(result_df, [tuple(row.values()) for row in expected.to_pylist()])
