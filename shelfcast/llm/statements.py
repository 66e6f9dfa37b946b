"""DuckDB reference queries for the corpus jobs and output columns that are computed exactly."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASED_DOCS_SQL = """(
    SELECT doc_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM {_LOWERCASED_DOCS_SQL})
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""

WORD_MODEL_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append({_WORDS_SQL}, ' ')) AS token FROM {_LOWERCASED_DOCS_SQL}
), counts AS (
    SELECT token, count(*) AS seen FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token
), sizes AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes
GROUP BY doc_id, train_tokens
"""

TEXT_MEASURES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 4)) AS start,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, len(words) - 4)])
            AS passage
    FROM texts
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(5) t(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
