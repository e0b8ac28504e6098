"""Straightforward DuckDB SQL reference implementations of the exact corpus queries, used as test oracles."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT query.vec_id AS query_id,
        row_number() OVER (
            PARTITION BY query.vec_id ORDER BY list_dot_product(query.vector, other.vector) DESC, other.vec_id
        )::INT AS rank,
        other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0 QUALIFY rank <= 5"""

NEAR_DUPLICATE_DOCUMENTS = f"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM (SELECT doc_id, {_WORDS} AS words FROM documents) WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""

FILTER_INTERACTIONS = r"""
    WITH RECURSIVE orders(filter_order) AS (
        SELECT '' UNION ALL
        SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
        WHERE NOT contains(filter_order, letter)),
    texts AS (
        SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    judged AS (
        SELECT part, quality, toxic, concat(
            if(len(words) < 50, 'A', ''),
            if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
        FROM texts LEFT JOIN labels USING (doc_id)),
    walked AS (
        SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
            list_min([place FOR place IN range(1, 7) IF place = 6 OR contains(failed, filter_order[place])]) AS leaves
        FROM judged, orders, range(1, 6) steps(step) WHERE length(filter_order) = 5)
    SELECT part, filter_order, step::INT AS step,
        count(*) FILTER (leaves > step) AS kept,
        count(*) FILTER (leaves = step) AS removed,
        count(*) FILTER (leaves < step AND fails) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (leaves = step AND quality = 1) AS good_lost,
        count(*) FILTER (leaves = step AND toxic = 1) AS toxic_lost,
        (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
    FROM walked GROUP BY part, filter_order, walked.step, letter"""
