"""Brute-force reference implementations of the queries that can be expressed in DuckDB SQL."""

_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

# Covers the license report columns that depend only on the four core license names.
LICENSE_NAME_PLACES = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS row, doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
names(words, label) AS (VALUES
    (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
    (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')),
places AS (
    SELECT row, label, unnest(list_filter(
        range(len(t.words)), lambda i: t.words[i + 1 : i + len(n.words)] = n.words)) AS place
    FROM texts t JOIN names n ON list_has_all(t.words, n.words))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (row) GROUP BY row, doc_id, len(words)
"""

REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT row, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, md5(string_agg(word, ' ') OVER ahead), NULL) AS content
    FROM words WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
repeats AS (SELECT content, true AS repeated FROM windows GROUP BY content HAVING count(content) > 1),
marked AS (
    SELECT row, place, word, count(repeated) OVER (PARTITION BY row ORDER BY place ROWS 34 PRECEDING) > 0 AS removed
    FROM windows LEFT JOIN repeats USING (content)),
totals AS (
    SELECT row, count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM marked GROUP BY row)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN totals USING (row)
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS row, doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 10) AS size
    FROM benchmark WHERE size > 0),
wanted AS (
    SELECT item,
        unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS content
    FROM items),
words AS (SELECT row, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts),
ahead AS (
    SELECT row, place,
        list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM words),
windows AS (
    SELECT row, place, size, array_to_string(next[:size], ' ') AS content
    FROM ahead JOIN (SELECT DISTINCT size FROM items) ON len(next) >= size),
hits AS (SELECT row, item, unnest(range(place, place + size)) AS place FROM windows JOIN wanted USING (content))
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row) GROUP BY row, doc_id, len(words)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row, vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.row, q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY row ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
