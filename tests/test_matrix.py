"""Tests for the handling of null and non-finite values in the feature matrix."""

import math

import pyarrow as pa
from pyspark.sql.functions import raise_error

from formbook.features import matrix
from formbook.features.matrix import FeatureMatrix
from tests.helpers import column


def collect_finite_features(spark, *feature_vectors):
    df = spark.createDataFrame(
        pa.table({"id": range(len(feature_vectors)), "features": feature_vectors})
    )
    return column(
        FeatureMatrix(df, ("first", "second")).finite().rows, "features", by="id"
    )


def test_replaces_null_nan_and_infinite_values_with_zero(spark):
    feature_vectors = [
        [1.5, invalid_value] for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    assert collect_finite_features(spark, *feature_vectors, [1e308, -1e308]) == [
        *[[1.5, 0.0]] * 4,
        [1e308, -1e308],
    ]


def test_finite_vectors_skip_elementwise_replacement(spark, monkeypatch):
    monkeypatch.setattr(
        matrix, "finite", lambda value: raise_error(value.cast("string")).cast("double")
    )
    assert collect_finite_features(spark, [1.5, -2.0]) == [[1.5, -2.0]]
