"""Brute-force DuckDB SQL reference implementations of some of the corpus queries."""

LINE_DEDUP_SQL = """
WITH lines AS (
    SELECT doc_id, source, line, position, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
    )
),
boilerplate AS (
    SELECT content, true AS cut FROM lines WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT source) >= 5
),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(cut) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (cut IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (content)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(cleaned.text, documents.text) AS text,
    coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAREST_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
        list_sum(list_transform(list_zip(query.vector, candidate.vector), lambda x: x[1] * x[2]))
            AS score
    FROM usable AS query JOIN usable AS candidate
        ON len(query.vector) = len(candidate.vector) AND query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER best_first::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""

DECONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
),
split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
items AS (
    SELECT *, least(len(words), 13) AS width FROM split WHERE NOT is_document AND len(words) > 0
),
windows AS (
    SELECT item_id, unnest(list_transform(range(1, len(words) - width + 2),
        lambda i: array_to_string(words[i : i + width - 1], ' '))) AS passage
    FROM items
),
passages AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda i: array_to_string(words[i : i + width - 1], ' '))) AS passage
    FROM split JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
    WHERE is_document
),
hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS position
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE is_document
"""
