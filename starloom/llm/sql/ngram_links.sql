-- The number of links in near_copies, from every pair of documents that shares a word 5-gram.
WITH ngrams AS (
    SELECT DISTINCT
        doc_id,
        unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))])::VARCHAR AS ngram
    FROM (
        SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM ngrams),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized one JOIN sized other ON one.ngram = other.ngram AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
)
SELECT doc_id, count(partner) AS n_links
FROM documents LEFT JOIN links USING (doc_id)
GROUP BY doc_id
