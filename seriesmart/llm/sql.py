"""Brute-force DuckDB reference queries that define the expected output of the exact corpus reports."""

BENCHMARK_OVERLAP = r"""
    WITH texts AS (
        SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark),
    split AS (
        SELECT doc_id, item_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM texts),
    phrases AS (
        SELECT item_id, least(len(words), 10) AS width,
               unnest([array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
        FROM split WHERE item_id IS NOT NULL AND len(words) > 0),
    places AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split WHERE item_id IS NULL),
    ahead AS (
        SELECT *, string_agg(word || ' ', '') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS rest
        FROM places),
    hits AS (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
        FROM ahead JOIN phrases ON word = split_part(phrase, ' ', 1) AND starts_with(rest, phrase || ' ')),
    found AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
        FROM hits GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
    FROM split LEFT JOIN found USING (doc_id) WHERE item_id IS NULL
"""

EMBEDDING_DUPLICATES = """
    WITH RECURSIVE usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
          AND len([x FOR x IN embedding IF x <> 0]) > 0),
    links AS MATERIALIZED (
        SELECT a.vec_id, b.vec_id AS other FROM usable a, usable b
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.95),
    reach AS (
        SELECT vec_id, vec_id AS other FROM embeddings
        UNION SELECT reach.vec_id, links.other FROM reach JOIN links ON reach.other = links.vec_id)
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
           min(other) AS component_id, min(other) = vec_id AS kept
    FROM reach GROUP BY vec_id
"""

SIMILAR_DOCUMENTS = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    places AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
               string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
               AS shingle
        FROM places QUALIFY place <= greatest(n - 3, 0)),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT s.doc_id, s.other FROM shared s JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = s.other
        WHERE 100 * s.n >= 90 * (a.n + b.n - s.n)),
    reach AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id)
    SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id
    FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES = r"""
    WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
    places AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS phrase
        FROM places),
    judged AS (SELECT *, place + 35 <= n AND count(*) OVER (PARTITION BY phrase) > 1 AS repeats FROM windows),
    marked AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
