-- The base statistics of the quality rules, in DuckDB SQL over the table documents.
WITH split AS (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
),
numbered AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
runs AS (
    SELECT
        row_no,
        place,
        list(word) OVER (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS run
    FROM numbered
),
repeated AS (
    SELECT row_no, place FROM runs WHERE len(run) = 5
    QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1
),
covered AS (
    SELECT row_no, count(DISTINCT place) AS repeat_words
    FROM (SELECT row_no, unnest(range(place, place + 5)) AS place FROM repeated)
    GROUP BY row_no
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
