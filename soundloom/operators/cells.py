"""A hierarchical spherical k-means index that prunes candidates for cosine similarity search.

Each cell is partitioned into subcells by assigning every vector to its most similar centre. Two
subcells are separated by the hyperplane that bisects their centres, so a search can prune every
subcell whose hyperplane lies outside the search angle. This holds for any choice of centres: they
affect performance, but never the result of an exact search.

Cells are split level by level until they are small, so the index grows with the data and each row
is compared with a logarithmic number of centres. Each level's centres are stored in a DataFrame and
fitted on the executors, using a bounded sample of the parent cell.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from soundloom.functions.matrices import (
    cosines_to_angles,
    row_chunks,
    to_list_array,
    to_matrix,
    to_unit_vectors,
    to_vectors,
    normalize_rows,
)
from soundloom.functions.sql_text import arrow_schema, to_ddl
from soundloom.limits import (
    BROADCAST_BYTES,
    ROWS_PER_CELL,
    MAX_BRUTE_FORCE_COMPARISONS,
    TILE_ROWS,
)
from soundloom.operators.joins import lookup, size_in_bytes
from soundloom.operators.sampling import row_hash_fraction
from soundloom.operators.tiles import map_tiles
from soundloom.sources.outputs import Version
from soundloom.workspace import materialize

# Computes additional columns for the rows of one cell, given the table of its subcells.
Router = Callable[[pa.Table, pa.Table], Mapping[str, object]]

SAMPLES_PER_SUBCELL = 32
_FIT_ITERATIONS = 5

_ROUNDING_TOLERANCE = 1e-14


def should_build_index(df: DataFrame, n_left: int, n_right: int) -> bool:
    """Return whether indexing the right side would make an exact search faster than brute force."""
    return n_left * n_right > MAX_BRUTE_FORCE_COMPARISONS.of(
        df
    ) and n_right >= 4 * ROWS_PER_CELL.of(df)


def approximate_angle_fraction(sigmas: float) -> Column:
    """Return the fraction of the search angle that covers most neighbours in an approximate search.

    A neighbour at angle ``a`` in an arbitrary direction is displaced by only about
    ``a / sqrt(dimensions)`` towards any one hyperplane, so it rarely lies beyond a hyperplane that
    is ``sigmas`` times as far away.
    """
    return expr(f"least(1, {sigmas} / sqrt(size(vector)))")


@dataclass(frozen=True)
class IndexLevel:
    """One index level, with a row per subcell: its parent ``cell``, its ``id`` and its unit centre ``vector``."""

    parts: DataFrame

    def route(
        self, df: DataFrame, router: Router, added_columns: Mapping[str, str]
    ) -> DataFrame:
        """Add the router's columns. Broadcast the level if it is small enough; otherwise shuffle both sides."""
        columns = dict(df.dtypes) | dict(added_columns)

        def route_cell(members: pa.Table, parts: pa.Table) -> list[dict]:
            routed = router(members, parts.sort_by("id"))
            return [
                {
                    name: routed[name] if name in added_columns else members[name]
                    for name in columns
                }
            ]

        if (broadcast := self._shared) is None:
            return map_tiles(df, self.parts, route_cell, columns)
        schema = arrow_schema(columns)

        def route_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parent_ids = broadcast.value["cell"].to_numpy()
            for batch in batches:
                members = pa.table(batch).sort_by("cell")
                cells, starts = np.unique(members["cell"].to_numpy(), return_index=True)
                for cell, (start, stop) in zip(
                    cells, pairwise([*starts, len(members)])
                ):
                    subcells = broadcast.value[
                        parent_ids.searchsorted(cell) : parent_ids.searchsorted(
                            cell, "right"
                        )
                    ]
                    if len(subcells):
                        yield from pa.table(
                            route_cell(members[start:stop], subcells)[0], schema=schema
                        ).to_batches()

        return df.mapInArrow(route_batches, to_ddl(columns))

    def place(self, df: DataFrame) -> DataFrame:
        """Assign each row to the nearest subcell of its cell, adding the angle to that centre as ``offset``."""
        return self.route(
            df, _assign_nearest_subcell, {"cell": "bigint", "offset": "double"}
        )

    @cached_property
    def _shared(self):
        if size_in_bytes(self.parts) > BROADCAST_BYTES.of(self.parts):
            return None
        return self.parts.sparkSession.sparkContext.broadcast(
            self.parts.toArrow().sort_by("cell")
        )


@dataclass(frozen=True)
class Cells:
    """A vector index: its ``levels``, and its ``items`` assigned to leaf cells.

    All tables have ``id``, ``vector`` and ``cell`` columns. The caller chooses each row's root cell,
    and rows are only compared with items under the same root.
    """

    levels: tuple[IndexLevel, ...]
    items: DataFrame

    @classmethod
    def fit(
        cls,
        items: DataFrame,
        n_items: int,
        leaf_size: int | None = None,
        measured: bool = False,
    ) -> "Cells":
        """Fit an index with about ``leaf_size`` items per leaf. ``measured`` adds subcell ``size`` and ``radius``."""
        leaf_size = leaf_size or ROWS_PER_CELL.of(items)
        # A cell's subcells must fit in one tile, so that a row is compared with all of them at once.
        fan_out = max(2, TILE_ROWS.of(items) // 2)
        levels = []
        for levels_left in range(
            math.ceil(math.log(max(n_items / leaf_size, 2), fan_out)), 0, -1
        ):
            n_subcells_sql = f"least(ceil(pow(count(*) / {leaf_size}, 1 / {levels_left})), {4 * fan_out})"
            level = IndexLevel(_fit_subcells(items, n_subcells_sql))
            items = materialize(level.place(items))
            if measured:
                cell_stats = items.groupBy(col("cell").alias("id")).agg(
                    count("*"), F.max("offset")
                )
                level = IndexLevel(
                    materialize(
                        level.parts.join(cell_stats.toDF("id", "size", "radius"), "id")
                    )
                )
            levels.append(level)
        return cls(tuple(levels), items.drop("offset"))

    @classmethod
    def load(cls, version: Version) -> "Cells":
        subcells = version.read("parts")
        depths = range((subcells.agg(F.max("depth")).first()[0] or 0) + 1)
        return cls(
            tuple(IndexLevel(subcells.where(f"depth = {depth}")) for depth in depths),
            version.read("items"),
        )

    def save(self, version: Version) -> None:
        level_dfs = [
            level.parts.withColumn("depth", lit(depth))
            for depth, level in enumerate(self.levels)
        ]
        version.write("parts", reduce(DataFrame.union, level_dfs))
        version.write("items", self.items)

    def place(self, df: DataFrame) -> DataFrame:
        """Assign each row to its leaf cell."""
        for level in self.levels:
            df = materialize(level.place(df).drop("offset"))
        return df

    def probe(
        self, df: DataFrame, search_angle: Column, initial_angle: Column | None = None
    ) -> DataFrame:
        """Replicate each row to every leaf cell that may contain a vector within ``search_angle``.

        With ``initial_angle``, a row only branches off its own root-to-leaf path across hyperplanes
        within that angle.
        """
        probes = df.withColumn(
            "reach", search_angle if initial_angle is None else initial_angle
        )
        for level in self.levels:
            routed = materialize(
                level.route(
                    probes,
                    _find_subcells_in_range,
                    {"own": "bigint", "parts": "array<bigint>"},
                )
            )
            is_own_cell = col("cell") == col("own")
            probes = (
                routed.withColumn("cell", explode("parts"))
                .withColumn(
                    "reach", when(is_own_cell, col("reach")).otherwise(search_angle)
                )
                .drop("own", "parts")
            )
        return probes.drop("reach")


def select_subcell_ids(mask: np.ndarray, parts: pa.Table) -> pa.ListArray:
    """Return the subcell ids selected by each row of a boolean mask with one column per subcell."""
    return to_list_array(parts["id"].to_numpy()[np.nonzero(mask)[1]], mask.sum(axis=1))


def fit_centres(unit_vectors: np.ndarray, max_centres: int) -> np.ndarray:
    """Fit up to ``max_centres`` distinct unit centres to a randomly ordered sample of unit vectors."""
    unit_vectors = unit_vectors[
        np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])
    ]
    centres = unit_vectors[unit_vectors.any(axis=1)][:max_centres]
    if not len(centres):
        centres = np.eye(1, unit_vectors.shape[1])
    for _ in range(_FIT_ITERATIONS):
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest_centres(unit_vectors, centres), unit_vectors)
        centres = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centres
        )
    return np.unique(centres, axis=0)


def nearest_centres(unit_vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the most similar centre for each unit vector."""
    chunks = row_chunks(len(unit_vectors), len(centres))
    return np.concatenate(
        [(unit_vectors[chunk] @ centres.T).argmax(axis=1) for chunk in chunks]
    )


def _fit_subcells(items: DataFrame, n_subcells_sql: str) -> DataFrame:
    """Fit subcell centres for each cell. The aggregate expression ``n_subcells_sql`` sets how many."""
    vectors = items.select("id", "vector", "cell")
    cell_sizes = materialize(
        vectors.groupBy("cell").agg(
            count("*").alias("size"), expr(n_subcells_sql).alias("wanted")
        )
    )
    sample = lookup(
        vectors.withColumn("draw", row_hash_fraction(0)), cell_sizes, "cell"
    ).where(f"draw * size < {SAMPLES_PER_SUBCELL} * (wanted + 1)")
    centres = sample.groupBy("cell").applyInArrow(
        _fit_spherical_kmeans, "cell bigint, vector array<double>"
    )
    return materialize(centres.withColumn("id", monotonically_increasing_id()))


def _fit_spherical_kmeans(sample: pa.Table) -> pa.Table:
    centres = fit_centres(
        to_unit_vectors(sample.sort_by("draw")["vector"]), sample["wanted"][0].as_py()
    )
    return pa.table(
        {
            "cell": np.full(len(centres), sample["cell"][0].as_py()),
            "vector": to_vectors(centres),
        }
    )


def _assign_nearest_subcell(members: pa.Table, parts: pa.Table) -> dict:
    unit_vectors = to_unit_vectors(members["vector"])
    centres = to_matrix(parts["vector"])
    labels = nearest_centres(unit_vectors, centres)
    return {
        "cell": parts["id"].take(labels),
        "offset": cosines_to_angles((unit_vectors * centres[labels]).sum(axis=1)),
    }


def _find_subcells_in_range(members: pa.Table, parts: pa.Table) -> dict:
    """Return the subcells within each row's search angle (``parts``) and its nearest subcell (``own``).

    ``own`` is null if the nearest centres are tied within the rounding tolerance.
    """
    unit_vectors = to_unit_vectors(members["vector"])
    centres = to_matrix(parts["vector"])
    sines = np.sin(np.minimum(members["reach"].to_numpy(), np.pi / 2))
    subcell_ids, labels, tie_masks = [], [], []
    for chunk in row_chunks(len(unit_vectors), len(centres)):
        scores = unit_vectors[chunk] @ centres.T
        labels.append(scores.argmax(axis=1))
        # The sine of the angle to a bisecting hyperplane is the nearest centre's score margin over
        # the other centre, divided by the distance between the two.
        margins = scores.max(axis=1, keepdims=True) - scores
        distances = np.sqrt(
            np.abs(2 - 2 * centres[labels[-1]] @ centres.T) + _ROUNDING_TOLERANCE
        )
        subcell_ids.append(
            select_subcell_ids(
                margins <= sines[chunk, None] * distances + _ROUNDING_TOLERANCE, parts
            )
        )
        tie_masks.append(np.count_nonzero(margins <= _ROUNDING_TOLERANCE, axis=1) > 1)
    nearest_indices = pa.array(np.concatenate(labels), mask=np.concatenate(tie_masks))
    return {
        "own": parts["id"].take(nearest_indices),
        "parts": pa.concat_arrays(subcell_ids),
    }
