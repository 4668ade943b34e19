"""DuckDB SQL fragments for vectors, text cleaning and ranking, shared by the other ``_sql`` modules."""

from collections.abc import Iterable

from soundloom.schema import FEATURES, TIMBRE_DIM


def format_columns(
    template: str, columns: Iterable[str] = FEATURES, separator: str = ", "
) -> str:
    """Format ``template`` for each column and join the results. ``{c}`` is its name, ``{i}`` its 1-based index."""
    return separator.join(
        template.format(c=name, i=i) for i, name in enumerate(columns, 1)
    )


def clean(text: str) -> str:
    return f"nullif(lower(trim({text}, ' ')), '')"


def cosine(a: str, b: str) -> str:
    norm_product = (
        f"sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b}))"
    )
    return f"coalesce(list_dot_product({a}, {b}) / nullif({norm_product}, 0), 0)"


def score(a: str, b: str) -> str:
    return f"(round({cosine(a, b)}, 6) + 0.0)"


def mean(vector: str, dim: int = len(FEATURES)) -> str:
    return f"[{', '.join(f'avg({vector}[{i + 1}])' for i in range(dim))}]"


def place(partition_by: str, order_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT"


GENRE = f"coalesce({clean('genre')}, 'unknown')"
ARTIST_NAMES = f"[{clean('piece')} FOR piece IN string_split(artists, ';') IF {clean('piece')} IS NOT NULL]"
IS_USABLE = format_columns("isfinite({c})", separator=" AND ")
FINITE_MEANS = format_columns(
    "avg({c}) FILTER (isfinite({c}::DOUBLE)) AS mean_{c}", ["popularity", *FEATURES]
)
Z_VECTOR = f"[{format_columns('coalesce(({c} - mean_{c}) / spread_{c}, 0)')}]"

# The standard deviation of a constant column is null rather than 0.
_SCALER_AGGREGATES = format_columns(
    "avg({c}) AS mean_{c}, CASE WHEN min({c}) < max({c}) THEN stddev_samp({c}) END AS spread_{c}"
)


def vectors_cte(table: str) -> str:
    """Build the CTEs ``stats`` (scaler statistics) and ``vectors`` (usable rows with z-scores as ``v``)."""
    return f"""
        stats AS (SELECT {_SCALER_AGGREGATES} FROM {table} WHERE {IS_USABLE}),
        vectors AS MATERIALIZED (SELECT t.*, {Z_VECTOR} AS v FROM {table} t, stats WHERE {IS_USABLE})"""


VECTORS_CTE = vectors_cte("tracks")

TIMBRES_CTE = f"""
    timbres AS MATERIALIZED (
        SELECT track_id, timbre::DOUBLE[] AS v FROM track_timbre
        WHERE len(timbre) = {TIMBRE_DIM} AND len([x FOR x IN timbre IF isfinite(x)]) = {TIMBRE_DIM})"""

# ``tagged`` adds the ``mood_id`` of the nearest centroid to each row of ``vectors``.
MOODS_CTE = f"""{VECTORS_CTE},
    centres AS (SELECT mood_id, mood_name, {Z_VECTOR} AS centre FROM moods, stats),
    mood_order AS (
        SELECT track_id, mood_id, mood_name, list_distance(v, centre) AS distance,
               {place("track_id", "list_distance(v, centre), mood_id")} AS nth
        FROM vectors, centres),
    tagged AS MATERIALIZED (
        SELECT vectors.*, mood_id FROM vectors JOIN mood_order USING (track_id) WHERE nth = 1)"""

SEEDS_CTE = """
    seeds AS MATERIALIZED (
        SELECT * FROM (SELECT DISTINCT playlist_id, track_id FROM playlist_tracks)
        JOIN vectors USING (track_id))"""


def featured_neighbours_sql(table: str, join_condition: str = "true") -> str:
    """Build a query for the 10 nearest neighbours ``t`` of each featured track ``s`` in a vector table."""
    return f"""
        SELECT * FROM (
            SELECT s.track_id AS seed_id,
                   {place("s.track_id", score("s.v", "t.v") + " DESC, t.track_id")} AS rank,
                   t.track_id, {score("s.v", "t.v")} AS score
            FROM {table} s JOIN {table} t ON s.track_id <> t.track_id AND {join_condition}
            WHERE s.track_id IN (SELECT track_id FROM featured_tracks))
        WHERE rank <= 10"""
