WITH occurrences AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS term FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM occurrences GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS size FROM occurrences GROUP BY ALL),
holders AS (SELECT term, count(*) AS df FROM counts GROUP BY ALL),
corpus AS (SELECT count(*) AS n, avg(size) AS mean_size FROM lengths),
asked AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
    FROM asked JOIN counts USING (term) JOIN holders USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, doc_id))::INT AS rank,
       doc_id, source, score
FROM scores JOIN documents USING (doc_id)
QUALIFY rank <= 5
