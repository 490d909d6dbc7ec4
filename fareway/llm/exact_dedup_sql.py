"""Reference SQL for the exact deduplication."""

EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER same AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER same = 1 AS kept,
       sha256(bare) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY bare ORDER BY n_chars DESC, doc_id)
"""
