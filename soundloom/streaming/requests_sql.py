"""DuckDB SQL for the final playlists of :mod:`soundloom.streaming.requests`."""

from soundloom.plans.matching_sql import request_matches_cte
from soundloom.plans.sound_sql import VECTORS_CTE, place, score

STREAM_SONG_REQUESTS = f"""
    WITH {VECTORS_CTE}, {request_matches_cte("vectors")}
    SELECT request_id, {place("request_id", score("s.v", "t.v") + " DESC, t.track_id")} AS position,
           s.track_id AS seed_id, t.track_id, {score("s.v", "t.v")} AS score
    FROM matches JOIN vectors s USING (track_id) JOIN vectors t ON s.track_id <> t.track_id
    QUALIFY position <= 10"""
