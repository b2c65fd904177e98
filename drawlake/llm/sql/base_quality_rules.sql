-- Each document's rule counts, and whether it fails the fixed rules.
WITH texts AS (
    SELECT
        doc_id,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
windows AS (
    SELECT doc_id, place, list(word) OVER next_eight AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW next_eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
),
repeated AS (FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
repeats AS (SELECT doc_id, count(DISTINCT place + step) AS covered FROM repeated, range(8) AS steps (step) GROUP BY ALL)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
