WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT document, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS lang_count
    FROM occurrences GROUP BY ALL HAVING count(DISTINCT document) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, lang_count, count(document) AS count
    FROM sources JOIN kept USING (lang) LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT lang, source, term, count,
           1 + 1000000000 * (count + 2)::HUGEINT // sum(count + 2) OVER own AS p,
           1 + 1000000000 * (lang_count + 2)::HUGEINT // sum(lang_count + 2) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), parts AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item,
           coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
    FROM sources AS one
    JOIN sources AS other ON one.lang = other.lang AND one.source != other.source
    LEFT JOIN shares AS a ON a.lang = one.lang AND a.source = one.source
    LEFT JOIN shares AS b ON b.lang = one.lang AND b.source = other.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE count > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 10
