-- Each document under the smoothed unigram model of the documents that are not held out.
WITH RECURSIVE checksums(doc_id, step, crc) AS (
    -- CRC-32 of the id's text, a bit per step.
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, step + 1,
        xor(crc >> 1, (xor(crc, ascii((doc_id::text)[step // 8 + 1]) >> (step % 8)) & 1) * 3988292384)
    FROM checksums WHERE step < 8 * length(doc_id::text)
), tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 10 = 0 AS held_out,
        unnest(list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ), ' ')) AS token
    FROM documents JOIN checksums USING (doc_id) WHERE step = 8 * length(doc_id::text)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL
), totals AS (
    SELECT coalesce(sum(c), 0)::bigint AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
