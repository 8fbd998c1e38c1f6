"""DuckDB reference queries for the :mod:`aislecast.llm.queries` results SQL can reproduce exactly."""

_WORDS_SQL = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
"""

WORD_BASELINE_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(words, '')) AS token,
           xor(list_reduce(
               flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
                        FOR digit IN string_split(doc_id::VARCHAR, '')]),
               lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
               4294967295
           ), 4294967295) % 7 = 2 AS held_out
    FROM ({_WORDS_SQL})
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY ALL)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen + 1) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_sort(list_distinct([
        array_to_string(words[n:n + 2], ' ')
        FOR n IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ])) AS shingles
    FROM ({_WORDS_SQL})
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       if(shingles = [], doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS set_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY ALL) USING (doc_id)
"""

WHITE_SPACE_DUPLICATES = r"""
SELECT doc_id, first(doc_id) OVER (equal ORDER BY n_code_points DESC, doc_id) AS keep_id,
       count(*) OVER equal AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
WINDOW equal AS (PARTITION BY content)
"""
