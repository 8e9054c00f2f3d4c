"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"""
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents"""

QUALITY_RESULTS_SQL = rf"""
WITH docs AS MATERIALIZED ({_WORDS_SQL}),
placed AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
phrases AS (
    SELECT doc, place, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS size
    FROM placed
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
twins AS (
    SELECT doc, place FROM phrases WHERE size = 8
    QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1),
repeats AS (
    SELECT doc, count(DISTINCT place + step) AS covered
    FROM (SELECT *, unnest(range(8)) AS step FROM twins) GROUP BY doc),
stutters AS (
    SELECT doc, count(*) FILTER (word = previous) AS n_stutters
    FROM (SELECT *, lag(word) OVER (PARTITION BY doc ORDER BY place) AS previous FROM placed)
    GROUP BY doc),
measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(text, '\p{{Lu}}')) AS n_capitals,
           len(regexp_extract_all(text, '[^\pL\pM\x20\x09-\x0D]')) AS n_non_letters,
           regexp_extract_all(text, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_stutters
    FROM docs LEFT JOIN repeats USING (doc) LEFT JOIN stutters USING (doc))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT (base_failed OR 2 * n_dup_lines > len(lines) OR 10 * n_symbols > n_words
            OR 5 * n_stutters > 2 * n_words OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words
            OR 5 * n_capitals > 2 * word_chars OR 2 * n_non_letters > word_chars) AS kept
FROM measured"""

DEDUPLICATED_WORDS_SQL = f"""
WITH docs AS MATERIALIZED ({_WORDS_SQL}),
placed AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS size
    FROM placed
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
judged AS (
    SELECT doc, place, word, size = 35 AND count(*) OVER (PARTITION BY phrase) > 1 AS recurs
    FROM windows),
marked AS (
    SELECT *, bool_or(recurs) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged),
cut AS (
    SELECT doc, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM marked GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM docs LEFT JOIN cut USING (doc)"""
