"""DuckDB equivalents of the corpus queries that can be expressed in plain SQL."""

from heliofleet.llm.quality_rules import STOP_WORDS

_STOP_WORDS = sorted({*STOP_WORDS, *map(str.capitalize, STOP_WORDS)})

QUALITY_RULES_SQL = rf"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
        FROM numbered),
    repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS covered
        FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1), range(5) t(step)
        GROUP BY doc_id),
    stops AS (SELECT doc_id, count(*) AS n_stops FROM numbered WHERE word IN {tuple(_STOP_WORDS)} GROUP BY doc_id),
    counts AS (
        SELECT doc_id, len(words) AS n_words,
            length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
            len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
            n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
            concat_ws(',',
                CASE WHEN n_words < 10 THEN 'n_words' END,
                CASE WHEN word_chars / greatest(n_words, 1) NOT BETWEEN 2 AND 14 THEN 'mean_word_length' END,
                CASE WHEN 4 * n_symbols > n_words THEN 'symbol_ratio' END,
                CASE WHEN 20 * (coalesce(n_stops, 0) + 2) < n_words + 10 THEN 'stop_word_ratio' END,
                CASE WHEN 2 * n_dup_lines > len(lines) THEN 'duplicate_line_ratio' END,
                CASE WHEN 10 * len([1 FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]')]) > 9 * len(lines)
                    THEN 'bullet_line_ratio' END,
                CASE WHEN 2 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')]) > len(lines)
                    THEN 'ellipsis_line_ratio' END,
                CASE WHEN 5 * n_repeat_words > n_words THEN 'repeated_word_ratio' END) AS failed
        FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id))
    SELECT * EXCLUDE (failed), failed = '' AS kept, failed AS failed_rules FROM counts"""

NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT asking.vec_id AS query_id, offered.vec_id,
            list_inner_product(asking.vector, offered.vector)::BIGINT AS score
        FROM vectors asking, vectors offered WHERE asking.vec_id % 100 = 0 AND asking.vec_id <> offered.vec_id)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 10"""

REPEATED_PASSAGES_SQL = r"""
    WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
        FROM numbered),
    judged AS (
        SELECT *, len(run) = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS later
        FROM windows),
    cut AS (
        SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged),
    runs AS (
        SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM cut)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
        (count(*) FILTER (opens))::INT AS n_repeats
    FROM split LEFT JOIN runs USING (doc_id) GROUP BY doc_id"""

HARD_NEGATIVES_SQL = """
    WITH vectors AS (
        SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS alike,
            list_inner_product(anchor.vector, other.vector)::BIGINT AS score
        FROM vectors anchor, vectors other WHERE anchor.vec_id % 100 = 0 AND anchor.vec_id <> other.vec_id),
    positives AS (
        SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE alike
        QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
    SELECT anchor_id, positive_id,
        (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INT AS rank,
        vec_id AS negative_id, positive_score, score AS negative_score
    FROM positives JOIN scored USING (anchor_id)
    WHERE NOT alike AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score QUALIFY rank <= 10"""
