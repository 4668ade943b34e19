"""Result comparison helpers and brute-force reference implementations of vector operations."""

import importlib
import math
import pkgutil
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

import soundloom
from soundloom import queries
from soundloom.plans.sound_sql import TIMBRES_CTE, VECTORS_CTE

# Reference DuckDB SQL keyed by query name, for the queries that define it.
REFERENCE_SQL = {
    name.lower(): sql
    for module in pkgutil.walk_packages(soundloom.__path__, "soundloom.")
    if module.name.endswith("_sql")
    for name, sql in vars(importlib.import_module(module.name)).items()
    if name.isupper() and callable(getattr(queries, name.lower(), None))
}


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect(config={"threads": 2, "memory_limit": "4GB"}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, non-list types and rows match, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        assert actual_item.type == expected_item.type or pa.types.is_list(
            actual_item.type
        ), actual_item.name
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_item, expected_item in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_item, expected_item
        ), f"{actual_item} is not {expected_item}"
    assert len(actual_rows) == len(expected_rows)


def run_concurrently(
    jobs: Mapping[Hashable, Callable[[], object]],
) -> dict[Hashable, Future]:
    """Run jobs in a thread pool, since small Spark jobs spend most of their time in query planning."""
    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(job) for key, job in jobs.items()}


def load_z_score_vectors(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted IDs of valid tracks and their z-score vectors."""
    return _vectors(
        run_duckdb_query(
            data_dir, f"WITH {VECTORS_CTE} SELECT track_id, v FROM vectors ORDER BY 1"
        )
    )


def load_timbre_vectors(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    return _vectors(
        run_duckdb_query(
            data_dir, f"WITH {TIMBRES_CTE} SELECT * FROM timbres ORDER BY 1"
        )
    )


def unit(points: np.ndarray) -> np.ndarray:
    return points / np.maximum(np.linalg.norm(points, axis=-1, keepdims=True), 1e-300)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (unit(left) @ unit(right).T).round(6)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.square(right - point).sum(axis=1) for point in left])


def pairwise_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(points))
    cluster_masks = {label: labels == label for label in set(labels)}
    for i, distances in enumerate(squared_distances(points, points)):
        same_cluster = cluster_masks[labels[i]]
        if same_cluster.sum() > 1:
            a = distances[same_cluster].sum() / (same_cluster.sum() - 1)
            b = min(
                distances[mask].mean()
                for label, mask in cluster_masks.items()
                if label != labels[i]
            )
            scores[i] = (b - a) / max(a, b) if max(a, b) else 0.0
    return scores


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, int]:
    """Run Lloyd's k-means from the given centroids and return the final centroids and iteration count."""
    for iteration in range(1, 21):
        labels = squared_distances(centroids, points).argmin(axis=0)
        new_centroids = [
            points[labels == i].mean(axis=0) if i in labels else c
            for i, c in enumerate(centroids)
        ]
        shift, centroids = np.linalg.norm(
            new_centroids - centroids, axis=1
        ).max(), np.array(new_centroids)
        if shift <= 1e-4:
            break
    return centroids, iteration


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest k-means cost across ten random initializations."""
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    fits = (
        run_lloyd_kmeans(points, rng.permutation(unique_points)[:k])[0]
        for _ in range(10)
    )
    return min(
        squared_distances(centroids, points).min(axis=0).sum() for centroids in fits
    )


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return sum(np.square(cluster - cluster.mean(axis=0)).sum() for cluster in clusters)


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["track_id"].to_numpy(), np.array(table["v"].to_pylist())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, str]:
        exact_values = [value for value in row if not isinstance(value, (float, list))]
        return repr(exact_values), repr(
            [round(value, 5) + 0.0 for value in row if isinstance(value, float)]
        )

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted
