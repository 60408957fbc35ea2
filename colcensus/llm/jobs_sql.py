"""Brute-force DuckDB SQL reference implementations of some of the corpus jobs, used by the tests."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_ASCII = (
    "translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_REACHABILITY_CTE = """
    reached(id, other) AS (
        SELECT id, other FROM links
        UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other),
    labels AS (
        SELECT id, n_links, least(id, smallest) AS component_id
        FROM (SELECT id, count(*) AS n_links FROM links GROUP BY id)
        JOIN (SELECT id, min(other) AS smallest FROM reached GROUP BY id) USING (id))"""

REPEATED_PASSAGE_REPORT = f"""
    WITH texts AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
        QUALIFY count(*) OVER ahead = 13),
    removed AS (
        SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS gone
        FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)))
    SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
    FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
    GROUP BY doc_id"""

URL_VERDICTS = f"""
    WITH rules(domain, start, verdict) AS (VALUES
        ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
    parts AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages),
    urls AS (SELECT page_id, {_LOWER_ASCII.format(text="part.host")} AS host, part.path AS path FROM parts)
    SELECT page_id, host, path, domain || start AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

NEAR_DUPLICATE_DOCUMENTS = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id AS id, {_WORDS.format(text=_LOWER_ASCII.format(text="text"))} AS words FROM documents),
    sets AS (
        SELECT id, list_distinct([
            array_to_string(words[place:place + 4], ' ')
            FOR place IN generate_series(1, greatest(len(words) - 4, sign(len(words))))]) AS shingles
        FROM texts),
    held AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.id, b.id AS other FROM held a JOIN held b ON a.shingle = b.shingle AND a.id != b.id
        GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    {_REACHABILITY_CTE}
    SELECT id AS doc_id, len(shingles) AS n_shingles, coalesce(component_id, id) AS component_id,
        coalesce(n_links, 0) AS n_links
    FROM sets LEFT JOIN labels USING (id)"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
            AND len([x FOR x IN embedding IF x != 0]) > 0),
    links AS (
        SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id != b.id
        WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93),
    {_REACHABILITY_CTE}
    SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(component_id, vec_id) AS component_id,
        coalesce(component_id, vec_id) = vec_id AS kept
    FROM embeddings LEFT JOIN labels ON id = vec_id"""
