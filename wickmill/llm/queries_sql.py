"""Straightforward DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

from wickmill.llm.quality import BASE_POLICY, RULE_BITS, RULES, STANDARD_POLICY

_TEXTS_SQL = "(SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text FROM documents)"


def _lower_ascii_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _word_windows_sql(width: int) -> str:
    return f"""(
        SELECT row_id, start,
               list(word) OVER (PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
                   AS following
        FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts))"""


def _count_chars_sql(char_class: str) -> str:
    return f"length(regexp_replace(text, '[^{char_class}]+', '', 'g'))"


def _count_matching_lines_sql(pattern: str) -> str:
    return f"len([line FOR line IN lines IF regexp_matches(line, '{pattern}')])"


LINE_DEDUP = rf"""
WITH texts AS MATERIALIZED {_TEXTS_SQL},
lines AS (
    SELECT *, {_lower_ascii_sql(r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')")} AS key
    FROM (SELECT row_id, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM texts))),
common AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT [doc_id]) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM (SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
      FROM lines LEFT JOIN common USING (key))
GROUP BY row_id, doc_id"""

_WORDS_SQL = rf"regexp_extract_all({_lower_ascii_sql('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (SELECT row_id, doc_id, {_WORDS_SQL} AS words FROM {_TEXTS_SQL}),
windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([words[i : i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0),
phrases AS (
    SELECT row_id, start, following[:width] AS phrase FROM {_word_windows_sql(10)}, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT row_id, list_unique(flatten(list(range(start, start + width)))) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM phrases JOIN windows USING (phrase) GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0)::BIGINT AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id)"""

QUALITY_RULES = rf"""
WITH texts AS MATERIALIZED (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM {_TEXTS_SQL}),
repeats AS (
    SELECT row_id, list_unique(flatten(list(range(start, start + 8))))::BIGINT AS repeated
    FROM (FROM {_word_windows_sql(8)} QUALIFY count(*) OVER (PARTITION BY row_id, following) > 1)
    GROUP BY row_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
           {_count_chars_sql("#*$%&|<>")} AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words, len(lines) AS n_lines,
           len([pair FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) AS n_echoes,
           {_count_matching_lines_sql(r"^\s*[-*•‣◦]\s")} AS n_bullet_lines, {_count_matching_lines_sql(r"(\.\.\.|…)$")} AS n_ellipsis_lines,
           {_count_chars_sql(r"\pL\pM")} AS n_letters, {_count_chars_sql(r"\p{Lu}")} AS n_capitals,
           {_count_chars_sql(r"\x00-\x08\x0E-\x1F\x{FFFD}")} AS n_broken
    FROM texts LEFT JOIN repeats USING (row_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed_bits & {BASE_POLICY.mask} <> 0 AS base_failed, failed_bits & {STANDARD_POLICY.mask} = 0 AS kept, failed_bits,
       '{STANDARD_POLICY.version}' AS policy,
       concat_ws(',', {", ".join(f"if({RULES[rule]}, '{rule}', NULL)" for rule in STANDARD_POLICY.rules)}) AS rejected_by
FROM (SELECT *, ({" + ".join(f"if({RULES[rule]}, {bit}, 0)" for rule, bit in RULE_BITS.items())})::BIGINT AS failed_bits
      FROM measured)"""


def _terms_sql(text: str) -> str:
    return rf"regexp_extract_all({_lower_ascii_sql(text)}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"


BENCHMARK_SEARCH = f"""
WITH counts AS MATERIALIZED (
    SELECT *, sum(tf) OVER (PARTITION BY row_id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT row_id, doc_id, term, count(*) AS tf
          FROM (SELECT row_id, doc_id, unnest({_terms_sql("text")}) AS term FROM {_TEXTS_SQL}) GROUP BY ALL)),
totals AS (SELECT count(DISTINCT row_id) AS documents, sum(tf) AS terms FROM counts),
asked AS (
    SELECT item_row, item_id, unnest({_terms_sql("text")}) AS term
    FROM (SELECT row_number() OVER () AS item_row, * FROM benchmark)),
scores AS (
    SELECT item_row, item_id, row_id, doc_id,
           sum(floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * documents // terms))))::BIGINT AS score
    FROM asked JOIN counts USING (term), totals GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_row ORDER BY score DESC, doc_id NULLS FIRST))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
