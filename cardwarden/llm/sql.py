"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

QUALITY_REPORT = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
           regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D[:punct:]]', '', 'g'),
                          '[0-9]', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, md5(body) AS version, unnest(string_split(body, chr(10))) AS line
          FROM texts)),
hosts AS (SELECT source, count(DISTINCT body) AS size FROM texts GROUP BY source),
judged_lines AS (
    SELECT lines.*, normalised != '' AND greatest(3, 0.005 * size)
               < count(DISTINCT version) OVER (PARTITION BY lines.source, normalised) AS removed
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source),
line_counts AS (
    SELECT doc_id,
           count(*) FILTER (n_words > 0) - count(DISTINCT line) FILTER (n_words > 0) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines,
           coalesce(sum(n_words) FILTER (removed), 0)::BIGINT AS n_removed_words
    FROM judged_lines GROUP BY doc_id),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS three
    FROM places WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS words_covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
       coalesce(words_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * n_removed_words <= 50 * n_words AS kept,
       n_removed_lines, n_removed_words
FROM texts JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""

DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
