"""DuckDB SQL for the basic counts of ``compute_text_statistics``, using the ``documents`` view."""

BASIC_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(
               string_split(coalesce(text, ''), chr(10)),
               lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
           ) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, start, words[start:start + 4] AS passage
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS start FROM texts)
), repeats AS (
    SELECT doc_id, count(DISTINCT position) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(start, start + 5)) AS position
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       len(words) < 10 OR 100 * coalesce(repeats.n_repeat_words, 0) > 20 * len(words) AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""
