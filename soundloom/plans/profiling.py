"""Profiling the catalogue: previews, column statistics, distributions and data quality checks."""

from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from soundloom.functions.numbers import all_finite, finite_or_null
from soundloom.functions.sql_text import quoted, string_literal
from soundloom.functions.text import genre_label
from soundloom.functions.vectors import is_finite_vector, is_nonzero, unpack_vector
from soundloom.operators.ranking import average_ranks, first_rows
from soundloom.operators.scaling import Scaler, correlation_matrix
from soundloom.schema import FEATURE_RANGES, FEATURES, NUMERIC_COLUMNS, TIMBRE_DIM
from soundloom.sources.outputs import Output
from soundloom.workspace import materialize

_PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def get_top_tracks(tracks: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` most popular tracks as a deterministic preview."""
    order = [desc("popularity"), asc("track_id")]
    top_tracks = first_rows(
        tracks.select("track_id", "title", "artists", "genre", "popularity"), n, order
    )
    return top_tracks.select(
        row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count the null, unusable and distinct values of every column in a single scan.

    Blank strings and non-finite numbers are unusable. The min, max and mean are computed over
    the remaining values, using the length for strings.
    """
    cells_sql = ", ".join(map(_profile_value_sql, df.schema))
    names_sql = ", ".join(map(string_literal, df.columns))
    value_counts = (
        df.selectExpr(f"inline(array({cells_sql}))")
        .groupBy("column_name", "is_usable", "text", "measure")
        .agg(count("*").alias("n"))
    )
    all_columns = df.sparkSession.sql(
        f"SELECT explode(array({names_sql})) AS column_name, 0L AS n"
    )
    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .withColumn("measure", expr("if(is_usable, measure, NULL)"))
        .groupBy("column_name")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(is_usable IS NULL, n, 0)) AS n_null"),
            expr("sum(if(NOT is_usable, n, 0)) AS n_unusable"),
            expr("count_if(is_usable) AS n_distinct"),
            expr("min(measure) AS min_value"),
            expr("max(measure) AS max_value"),
            expr(
                "try_divide(sum(measure * n), sum(if(is_usable, n, 0))) AS mean_value"
            ),
        )
    )


def validate_tracks(
    tracks: DataFrame, track_timbre: DataFrame, out_dir: str
) -> DataFrame:
    """Report values that are invalid for clustering as ``(track_id, column_name, problem)``.

    Tracks are written to two partitions, ``tracks/status=passed`` and ``tracks/status=quarantined``.
    """
    timbre_problem = (
        when(array_size("timbre") != TIMBRE_DIM, "wrong_length")
        .when(~is_finite_vector("timbre"), "not_finite")
        .when(~is_nonzero("timbre"), "zero_vector")
    )
    timbres = track_timbre.dropna(subset="timbre").select(
        "track_id",
        lit(True).alias("has_timbre"),
        timbre_problem.alias("timbre_problem"),
    )
    checks = {name: _feature_validation_sql(name) for name in FEATURES}
    checks["timbre"] = "if(has_timbre, timbre_problem, 'missing')"
    checks_sql = ", ".join(
        f"struct('{name}' AS column_name, {check} AS problem)"
        for name, check in checks.items()
    )
    validated = (
        tracks.join(timbres, "track_id", "left")
        .withColumn(
            "problems",
            expr(f"filter(array({checks_sql}), it -> it.problem IS NOT NULL)"),
        )
        .withColumn("status", expr("if(size(problems) = 0, 'passed', 'quarantined')"))
        .drop("has_timbre", "timbre_problem")
    )
    with Output(tracks.sparkSession, out_dir).commit() as version:
        stored = version.write("tracks", validated, partition_by="status")
    return stored.where("status = 'quarantined'").select("track_id", inline("problems"))


def compute_feature_histograms(tracks: DataFrame, n_bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram over each feature's expected range, including empty bins.

    Bin -1 holds the values below the range and bin ``n_bins`` those above it.
    """
    ranges_sql = ", ".join(
        f"struct('{name}' AS feature, {name} AS value, {low}D AS low, {high}D AS high)"
        for name, (low, high) in FEATURE_RANGES.items()
    )
    bin_sql = f"""
        CASE WHEN value < low THEN -1
             WHEN value > high THEN {n_bins}
             ELSE least(int(floor({n_bins} * (value - low) / (high - low))), {n_bins - 1}) END"""
    values = tracks.selectExpr(f"inline(array({ranges_sql}))").where(
        all_finite("value")
    )
    all_bins = tracks.sparkSession.range(-1, n_bins + 1, numPartitions=1).select(
        explode(lit(list(FEATURES))), expr("int(id)"), lit(0)
    )
    total = F.sum("n_tracks").over(Window.partitionBy("feature"))
    return (
        values.selectExpr("feature", f"{bin_sql} AS bin", "1 AS n")
        .union(all_bins)
        .groupBy("feature", "bin")
        .agg(F.sum("n").alias("n_tracks"))
        .withColumn("share", try_divide("n_tracks", total))
    )


def estimate_feature_quantiles(tracks: DataFrame) -> DataFrame:
    """Estimate each feature's quartiles and tail percentiles per genre, using mergeable sketches."""
    fractions_sql = ", ".join(f"{fraction}D" for fraction in _PERCENTILES.values())
    summaries_sql = ", ".join(
        f"""struct('{name}' AS feature, count({name}) AS n_values,
                   percentile_approx({name}, array({fractions_sql}), {_PERCENTILE_ACCURACY}) AS found)"""
        for name in FEATURES
    )
    return (
        tracks.withColumns({name: finite_or_null(name) for name in FEATURES})
        .groupBy(genre_label().alias("genre"))
        .agg(expr(f"array({summaries_sql}) AS features"))
        .selectExpr("genre", "inline(features)")
        .where("n_values > 0")
        .select(
            "genre", "feature", "n_values", *unpack_vector("found", list(_PERCENTILES))
        )
    )


def compute_feature_correlations(tracks: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations between numeric columns, over rows where all are finite."""
    columns = sorted(NUMERIC_COLUMNS)
    complete_tracks = tracks.where(all_finite(*columns))
    pairs = list(combinations(range(len(columns)), 2))
    report = {
        "column_a": [columns[i] for i, _ in pairs],
        "column_b": [columns[j] for _, j in pairs],
        "n_tracks": [complete_tracks.count()] * len(pairs),
    }
    ranks = materialize(average_ranks(complete_tracks, "track_id", columns))
    for method, df in {"pearson": complete_tracks, "spearman": ranks}.items():
        scaler = Scaler.fit(df, columns)
        matrix, stddevs = correlation_matrix(df, scaler), scaler.deviations
        values = [matrix[i, j] if stddevs[i] and stddevs[j] else None for i, j in pairs]
        report[method] = pa.array(values, pa.float64())
    return tracks.sparkSession.createDataFrame(pa.table(report))


def _profile_value_sql(field: StructField) -> str:
    """Build the SQL struct that profiles a value. ``text`` and ``measure`` together identify distinct values."""
    value = quoted(field.name)
    is_usable = f"if({value} IS NULL, NULL, true)"
    text = f"string({value})"
    measure = "NULL"
    if isinstance(field.dataType, StringType):
        is_usable = f"trim({value}) != ''"
        measure = f"length({value})"
    elif isinstance(field.dataType, (FloatType, DoubleType)):
        is_usable = f"abs({value}) < double('inf')"
        text = "string(NULL)"
        measure = value
    elif isinstance(field.dataType, NumericType):
        measure = value
    return f"""struct({string_literal(field.name)} AS column_name, {is_usable} AS is_usable,
                      {text} AS text, double({measure}) AS measure)"""


def _feature_validation_sql(name: str) -> str:
    low, high = FEATURE_RANGES[name]
    # Audio analysis reports a tempo of 0 when no beat is detected, so tempo's lower bound is exclusive.
    too_low = f"{name} <= {low}" if name == "tempo" else f"{name} < {low}"
    return f"""
        CASE WHEN {name} IS NULL THEN 'missing'
             WHEN abs({name}) >= double('inf') THEN 'not_finite'
             WHEN {too_low} OR {name} > {high} THEN 'out_of_range' END"""
