"""Change feed processing: catalogue upserts, feature scaling and drift monitoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, expr

from soundloom.functions.periods import week_start
from soundloom.functions.sql_text import double_literal
from soundloom.operators.ranking import top_per_group
from soundloom.operators.scaling import Scaler
from soundloom.plans.sound import fit_scaler, filter_usable
from soundloom.schema import CATALOG_SCHEMA, FEATURES, TRACK_DETAIL_COLUMNS
from soundloom.sources.keyed_tables import KeyedTable
from soundloom.sources.outputs import Output


def invalid_update_reason() -> Column:
    """Return a column with the reason an update is invalid, or null for a valid update."""
    return expr("""
        CASE WHEN track_id IS NULL THEN 'missing_track_id'
             WHEN change_type IN ('upsert', 'delete') THEN NULL
             ELSE 'unknown_change_type' END""")


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    return updates.withColumn("reason", invalid_update_reason()).where(
        "reason IS NOT NULL"
    )


def to_track_states(updates: DataFrame) -> DataFrame:
    """Convert each valid update to the resulting track state. Deletes become tombstones with null details."""
    return updates.where(invalid_update_reason().isNull()).selectExpr(
        "track_id",
        *[
            f"if(change_type = 'upsert', {name}, NULL) AS {name}"
            for name in TRACK_DETAIL_COLUMNS
        ],
        "change_type = 'delete' AS is_deleted",
        "changed_at",
        "update_id AS last_update_id",
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each track by event time, regardless of arrival order."""
    return top_per_group(
        states, ["track_id"], [desc("changed_at"), desc("last_update_id")], 1
    )


def upserts(updates: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return ``update_id``, ``track_id``, ``extra_cols`` and features for upserts, deduplicated by ``update_id``."""
    valid_upserts = updates.where("change_type = 'upsert' AND track_id IS NOT NULL")
    return valid_upserts.select(
        "update_id", "track_id", *extra_cols, *FEATURES
    ).dropDuplicates(["update_id"])


def upsert_catalog(tracks: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Apply updates to the stored catalogue and return its tracks with their ``last_update_id``.

    The first run initializes the catalogue from ``tracks``. Deleted tracks stay in the ``state``
    table as tombstones, so updates are idempotent and batches can be applied in any order.
    Each run writes only the changed tracks, and writes invalid updates to ``quarantine``.
    """
    state_table = KeyedTable(
        Output(tracks.sparkSession, out_dir), "state", "track_id", latest_states
    )
    cdc_defaults = [
        "false AS is_deleted",
        "cast(NULL AS timestamp_ntz) AS changed_at",
        "bigint(NULL) AS last_update_id",
    ]
    state_table.change(
        latest_states(to_track_states(updates)),
        initial=tracks.selectExpr(*CATALOG_SCHEMA, *cdc_defaults),
        quarantine=get_invalid_updates(updates).distinct(),
    )
    return (
        state_table.read()
        .where("NOT is_deleted")
        .select(*CATALOG_SCHEMA, "last_update_id")
    )


def save_scaler(tracks: DataFrame, out_dir: str) -> None:
    """Fit the feature scaler to the catalogue and store it for later scoring."""
    with Output(tracks.sparkSession, out_dir).commit() as version:
        version.write("scaler", fit_scaler(tracks).to_frame(tracks.sparkSession))


def scale_updates(
    updates: DataFrame, scaler_dir: str, with_mean: bool = False, with_std: bool = True
) -> DataFrame:
    """Scale the features of each usable upsert with the stored scaler, without refitting it."""
    scaler = Scaler.from_frame(
        Output(updates.sparkSession, scaler_dir).latest().read("scaler")
    )
    scaled_cols = scaler.scaled("scaled_", with_mean, with_std)
    return upserts(filter_usable(updates)).select("update_id", "track_id", *scaled_cols)


def compute_feature_drift(tracks: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the weekly feature drift of upserts from the catalogue, in catalogue standard deviations.

    A ``mean_shift`` far from 0 or a ``spread_ratio`` far from 1 indicates that the scaler and the
    clusters should be refitted.
    """
    baseline = fit_scaler(tracks)
    feature_stats_sql = ", ".join(
        f"""struct('{name}' AS feature, avg({name}) AS week_mean, stddev_samp({name}) AS spread,
                   {double_literal(mean)} AS usual_mean, {double_literal(stddev)} AS usual_spread)"""
        for name, mean, stddev in zip(
            baseline.columns, baseline.means, baseline.deviations
        )
    )
    return (
        upserts(filter_usable(updates), week_start("changed_at").alias("week_start"))
        .groupBy("week_start")
        .agg(
            count("*").alias("n_updates"),
            expr(f"array({feature_stats_sql}) AS features"),
        )
        .selectExpr("week_start", "n_updates", "inline(features)")
        .selectExpr(
            "week_start",
            "feature",
            "n_updates",
            "week_mean",
            "try_divide(week_mean - usual_mean, usual_spread) AS mean_shift",
            "try_divide(spread, usual_spread) AS spread_ratio",
        )
    )
