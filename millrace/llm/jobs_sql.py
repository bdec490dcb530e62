"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
    WINDOW copies AS (PARTITION BY lowered)
"""

WORD_SCORES_SQL = rf"""
    WITH tokens AS (
        SELECT doc_id, held_out, unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') || [' ']) AS token
        FROM documents
    ),
    counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
    sizes AS (SELECT sum(n)::BIGINT AS train_tokens, count(*) AS n_words FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
        sum(log10((coalesce(n, 0) + 1) / (train_tokens + n_words + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), sizes
    GROUP BY doc_id, held_out, train_tokens
"""
