"""Incremental refresh of stored similar-track lists as the catalogue changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from soundloom.operators.joins import lookup
from soundloom.operators.neighbours import most_similar
from soundloom.operators.ranking import top_per_group
from soundloom.operators.recommend import similar_items
from soundloom.operators.scaling import Scaler
from soundloom.plans.sound import fit_scaler, build_track_vectors
from soundloom.plans.updates import latest_states, to_track_states
from soundloom.schema import FEATURES
from soundloom.sources.outputs import Output
from soundloom.workspace import materialize


def store_similar_tracks(
    tracks: DataFrame, seeds: DataFrame, out_dir: str, k: int = 10
) -> None:
    """Run a full build of the seeds' similar-track lists and store them with the scaler and ``k``."""
    spark = tracks.sparkSession
    scaler = fit_scaler(tracks)
    neighbours = similar_items(
        build_track_vectors(tracks, scaler=scaler), seeds, "track_id", k=k
    )
    with Output(spark, out_dir).commit() as version:
        version.write("settings", scaler.to_frame(spark).withColumn("k", lit(k)))
        version.write("lists", neighbours)


def refresh_similar_tracks(
    tracks: DataFrame, updates: DataFrame, seeds: DataFrame, out_dir: str
) -> DataFrame:
    """Refresh the stored lists for ``tracks`` with ``updates`` applied, and return old and new ranks.

    The refreshed lists match a full rebuild with the stored scaler. If neither a seed nor any of its
    neighbours has changed, only changed tracks can enter its list, so the seed is scored against
    those alone. Only the remaining seeds require a search of the full catalogue.
    """
    output = Output(tracks.sparkSession, out_dir)
    previous_version = output.latest()
    settings = previous_version.read("settings")
    old_neighbours = previous_version.read("lists")
    scaler = Scaler.from_frame(settings)
    k = settings.first()["k"]

    changes = materialize(
        latest_states(to_track_states(updates)).select("track_id", *FEATURES)
    )
    changed_ids = changes.select("track_id")
    changed_vectors = build_track_vectors(changes, scaler=scaler)
    unchanged_vectors = lookup(
        build_track_vectors(tracks, scaler=scaler), changed_ids, "track_id", "left_anti"
    )

    seed_ids = seeds.selectExpr("track_id AS seed_id")
    seed_dependencies = old_neighbours.selectExpr(
        "seed_id", "explode(array(seed_id, track_id)) AS track_id"
    )
    affected_seeds = lookup(seed_dependencies, changed_ids, "track_id", "left_semi")
    unaffected_neighbours = materialize(
        old_neighbours.join(seed_ids, "seed_id", "left_semi").join(
            affected_seeds, "seed_id", "left_anti"
        )
    )
    unaffected_ids = unaffected_neighbours.where("rank = 1").selectExpr(
        "seed_id AS track_id"
    )
    unaffected_seeds = lookup(
        unchanged_vectors, unaffected_ids, "track_id", "left_semi"
    ).toDF("seed_id", "vector")
    candidates = most_similar(
        unaffected_seeds, changed_vectors, k, query_id="seed_id", item_id="track_id"
    )
    order_by = [desc("score"), "track_id"]
    reranked = top_per_group(
        unaffected_neighbours.unionByName(candidates), ["seed_id"], order_by, k, "rank"
    )
    rebuilt = similar_items(
        unchanged_vectors.union(changed_vectors),
        seeds.join(unaffected_ids, "track_id", "left_anti"),
        "track_id",
        k=k,
    )

    with output.commit() as version:
        version.write("settings", settings)
        new_neighbours = version.write("lists", reranked.unionByName(rebuilt))
    join_keys = ["seed_id", "track_id"]
    return old_neighbours.selectExpr(*join_keys, "rank AS old_rank").join(
        new_neighbours.selectExpr(*join_keys, "rank AS new_rank", "score AS new_score"),
        join_keys,
        "full",
    )
