"""DuckDB reference queries for the exact results of :mod:`tablelearn.plans.movies`."""

from tablelearn.plans.feeds_sql import MOVIE_LINES

# DuckDB fails on invalid UTF-8, so each URL is tokenised into characters and malformed sequences,
# and any token that cannot be decoded is replaced with U+FFFD.
_UTF8_CONTINUATION_PATTERN = "(?:%[89ab][0-9a-f])"
_URL_TOKEN_PATTERN = (
    f"(?i)[^%]+|%(?:c[2-9a-f]|d[0-9a-f]){_UTF8_CONTINUATION_PATTERN}"
    f"|(?:%e0%[ab][0-9a-f]|%ed%[89][0-9a-f]|%e[1-9abcef]{_UTF8_CONTINUATION_PATTERN}){_UTF8_CONTINUATION_PATTERN}?"
    f"|(?:%f0%[9ab][0-9a-f]|%f4%8[0-9a-f]|%f[1-3]{_UTF8_CONTINUATION_PATTERN}){_UTF8_CONTINUATION_PATTERN}{{0,2}}|%.."
)

CATALOG = f"""
SELECT min(line_id) AS line_id, f[1] AS movie_id, f[2] AS title, f[3] AS release_date,
    f[4] AS video_release_date,
    coalesce(array_to_string(
        [coalesce(try(url_decode(piece)), chr(65533))
         FOR piece IN regexp_extract_all(replace(f[5], '+', ' '), '{_URL_TOKEN_PATTERN}')], ''), '') AS url,
    n[6:24]::INT[] AS flags, count(*) AS copies
FROM {MOVIE_LINES} WHERE reason IS NULL GROUP BY ALL"""

_GENRES_CTE = f"""
WITH tagged AS MATERIALIZED (
    SELECT line_id, unnest([g::INT FOR g IN range(19) IF flags[g + 1] = 1]) AS genre_no
    FROM ({CATALOG})),
names AS (
    SELECT unnest(range(19))::INT AS genre_no, unnest(string_split(
        'Unknown Action Adventure Animation Childrens Comedy Crime Documentary Drama Fantasy '
        || 'FilmNoir Horror Musical Mystery Romance SciFi Thriller War Western', ' ')) AS genre),
totals AS (
    SELECT genre_no, genre, count(line_id) AS movies
    FROM names LEFT JOIN tagged USING (genre_no) GROUP BY ALL),
shared AS (
    SELECT a.genre_no AS i, b.genre_no AS j, count(*) AS movies
    FROM tagged a JOIN tagged b USING (line_id) GROUP BY ALL),
pairs AS (
    SELECT a.genre_no AS i, b.genre_no AS j, a.genre AS genre_i, b.genre AS genre_j,
        coalesce(shared.movies, 0) AS movies, shared.movies / sqrt(a.movies * b.movies) AS cosine
    FROM totals a JOIN totals b ON a.genre_no < b.genre_no
        LEFT JOIN shared ON shared.i = a.genre_no AND shared.j = b.genre_no)"""

GENRE_TOTALS = f"{_GENRES_CTE} SELECT * FROM totals"

GENRE_COOCCURRENCES = f"{_GENRES_CTE} SELECT * EXCLUDE (cosine) FROM pairs"

GENRE_COSINES = f"{_GENRES_CTE} SELECT i, j, cosine FROM pairs WHERE movies > 0"

GENRE_ANGLES = f"""{_GENRES_CTE}
SELECT i, list_concat(repeat([0::DOUBLE], i + 1),
    list(coalesce(2 * acos(1 - cosine) / pi(), 0) ORDER BY j)) AS angles
FROM pairs GROUP BY i HAVING sum(movies) > 0"""
