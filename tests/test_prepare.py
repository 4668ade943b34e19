"""Tests for column operators, scaling and averaging, using synthetic data."""

from math import inf, isnan, nan

import numpy as np
import pytest
from pyspark.ml.feature import StandardScaler, VectorAssembler

from soundloom.functions.text import parse_artist_names
from soundloom.functions.vectors import normalize_vectors
from soundloom.operators import prepare
from soundloom.operators.scaling import standardize
from soundloom.plans.cleaning import filter_by_rule


def column(df, name):
    return [row[name] for row in df.collect()]


def test_column_names_with_dots_and_spaces_are_treated_literally(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 4.0D, 'A'), (2, 0D, 'B') t(`disc.no`, ` Play Time`, `a``b`)"
    )
    result = filter_by_rule(
        prepare.lower_columns(df, ["a`b"]),
        {"disc.no": "disc", "a`b": "x.y"},
        {"half.time": "` Play Time` / 2", "again": "`half.time` * 2"},
        "`disc.no` = 1",
    )
    assert [row.asDict() for row in result.collect()] == [
        {"disc": 1, "x.y": "a", "half.time": 2, "again": 4}
    ]
    assert prepare.column_means(df, [" Play Time"], ["disc.no"]).count() == 2


def test_split_preserves_empty_tokens_and_nulls(spark):
    df = spark.sql("SELECT * FROM VALUES ('Ada;Bo'), ('Cy;;'), (NULL) t(artists)")
    tokens = column(prepare.split_column(df, "artists", ";"), "artists")
    assert tokens == [["Ada", "Bo"], ["Cy", "", ""], None]


def test_lowercasing_uses_full_unicode_case_mapping(spark):
    df = spark.sql("SELECT 'İ ; ΟΔΟΣ;;İ;\tB ' AS artists")
    assert df.select(parse_artist_names()).first()[0] == ["İ".lower(), "οδος", "\tb"]


def test_round_columns_applies_half_up_to_decimal_representation(spark):
    df = spark.sql(
        "SELECT explode(array(0.285D, -7.255D, 1.005D, double('inf'), NULL)) AS x"
    )
    assert column(prepare.round_columns(df, ["x"], 2), "x") == [
        0.29,
        -7.26,
        1.01,
        inf,
        None,
    ]


def test_assemble_vector_respects_on_invalid_for_null_and_nan(spark):
    df = spark.createDataFrame(
        [(1, inf, 2), (2, None, 2), (3, nan, 2)], "id int, a double, b int"
    )
    assert column(
        prepare.assemble_vector(df, ["b", "a"], on_invalid="skip"), "features"
    ) == [[2, inf]]
    vectors = column(
        prepare.assemble_vector(df, ["a", "b"], on_invalid="keep"), "features"
    )
    assert [isnan(vector[0]) for vector in vectors] == [False, True, True]
    with pytest.raises(Exception, match="null or NaN"):
        prepare.assemble_vector(df, ["a", "b"]).collect()
    with pytest.raises(ValueError, match="on_invalid"):
        prepare.assemble_vector(df, ["a"], on_invalid="guess")


@pytest.mark.parametrize(
    ("with_mean", "with_std"), [(False, True), (True, True), (True, False)]
)
def test_standardize_matches_mllib(spark, with_mean, with_std):
    df = spark.sql(
        "SELECT * FROM VALUES (1D, 10D, 5D), (2D, 20D, 5D), (4D, 30D, 5D) t(a, b, c)"
    )
    actual, _ = standardize(
        prepare.assemble_vector(df, df.columns), "features", with_mean, with_std
    )
    assembled = VectorAssembler(inputCols=df.columns, outputCol="raw").transform(df)
    scaler = StandardScaler(
        inputCol="raw", outputCol="z", withMean=with_mean, withStd=with_std
    )
    expected = [
        vector.toArray()
        for vector in column(scaler.fit(assembled).transform(assembled), "z")
    ]
    assert np.allclose(column(actual, "features"), expected)


def test_cluster_profile_ignores_non_finite_values(spark):
    df = spark.createDataFrame(
        [(0, 0.5), (0, 0.75), (0, nan), (1, None)], "cluster int, energy double"
    )
    profile = prepare.cluster_profile(df, "cluster", ["energy"], 2)
    assert sorted(profile.collect()) == [(0, 3, 0.63), (1, 1, None)]


def test_repeated_normalization_keeps_query_plan_small(spark):
    df = spark.range(2).selectExpr("array(id * 3D, id * 4D) AS v")
    for _ in range(3):
        df = normalize_vectors(df, "v")
    assert np.allclose(column(df, "v"), [[0, 0], [0.6, 0.8]])
    assert df._jdf.queryExecution().optimizedPlan().toString().count("SQRT") == 3
