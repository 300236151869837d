"""Independent DuckDB SQL reference implementations of the deterministic corpus queries."""

EXACT_COPIES = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scored AS (
        SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector)::BIGINT AS score
        FROM vectors asking JOIN vectors other ON asking.vec_id <> other.vec_id WHERE asking.vec_id % 20 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 20"""

# Covers the ``document_likelihoods`` columns that depend only on unigram counts.
UNIGRAM_LIKELIHOODS = r"""
    WITH tokens AS (
        SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(translate(coalesce(text, ''),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'), ' end')) AS token
        FROM documents JOIN folds USING (doc_id)
    ), counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
           sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""

INFILLING_EXAMPLES = """
    WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
               [('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
        FROM documents
    ), cut AS (
        SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
               '<P>' || substr(whole, 1, low) AS head, '<M>' || substr(whole, low + 1, high - low) AS middle,
               '<S>' || substr(whole, high + 1) AS tail,
               CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                    WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
        FROM drawn
    )
    SELECT doc_id, n, form, if(form <> 'plain', low, NULL) AS prefix_chars,
           if(form <> 'plain', high - low, NULL) AS middle_chars,
           sha256(CASE form WHEN 'psm' THEN head || tail || middle WHEN 'spm' THEN tail || head || middle
                  ELSE whole END) AS output_sha256,
           sha256(whole) AS restored_sha256
    FROM cut"""
