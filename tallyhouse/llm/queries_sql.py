"""DuckDB equivalents of the corpus queries that can be fully expressed in plain SQL."""

EXACT_DUPLICATES = """
WITH folded AS (
    SELECT doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER alike AS keep_id, count(*) OVER alike AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(text) AS text_sha256
FROM folded
WINDOW alike AS (PARTITION BY text)
"""
