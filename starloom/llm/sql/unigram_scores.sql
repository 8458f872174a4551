-- The figures of language_model_scores that follow from word counts alone.
WITH tokens AS (
    SELECT
        doc_id,
        held_out,
        unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || ['end of text']) AS token
    FROM (
        SELECT
            *,
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                AS lowered,
            list_contains($held_out_ids, doc_id) AS held_out
        FROM documents
    )
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
    sum(log10(
        (coalesce(seen, 0) + 0.5) / (SELECT sum(seen) + 0.5 * (count(*) + 1) FROM counts)
    )) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
