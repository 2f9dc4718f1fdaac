-- What each step of each order of the five filters does to the documents of each source.
WITH words AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), checked AS (
    SELECT part, doc_id,
           [len(words) < 200,
            100 * len(list_distinct(words)) < 50 * len(words),
            100 * len(regexp_replace(body, '[^A-Z]', '', 'g')) > 2 * len(body),
            regexp_matches(body, '[#$%&*|]'),
            doc_id > min(doc_id) OVER (PARTITION BY body)] AS fails
    FROM words
), flagged AS (
    SELECT part, fails, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
    FROM checked LEFT JOIN labels USING (doc_id)
), cells AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM flagged GROUP BY ALL
), orders AS (
    SELECT [a.f, b.f, c.f, d.f, e.f] AS filters
    FROM range(1, 6) a(f), range(1, 6) b(f), range(1, 6) c(f), range(1, 6) d(f), range(1, 6) e(f)
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
    SELECT filters, step, filters[step] AS own, filters[:step - 1] AS before
    FROM orders, range(1, 6) s(step)
), counted AS (
    SELECT part, filters, step, own,
           fails[own] AS failed,
           len(list_filter(before, lambda f: fails[f])) > 0 AS gone,
           len(list_filter(fails, lambda f: f)) = 1 AS once,
           n, good, toxic
    FROM cells, steps
), sums AS (
    SELECT part, filters, step, own,
           coalesce(sum(n) FILTER (NOT gone AND NOT failed), 0) AS kept,
           coalesce(sum(n) FILTER (NOT gone AND failed), 0) AS removed,
           coalesce(sum(n) FILTER (gone AND failed), 0) AS redundant,
           coalesce(sum(n) FILTER (failed AND once), 0) AS unique_fails,
           coalesce(sum(good) FILTER (NOT gone AND failed), 0) AS good_lost,
           coalesce(sum(toxic) FILTER (NOT gone AND failed), 0) AS toxic_lost
    FROM counted GROUP BY ALL
)
SELECT part, array_to_string(list_transform(filters, lambda f: 'ABCDE'[f]), '') AS filter_order, step::INTEGER AS step,
       kept::BIGINT AS kept, removed::BIGINT AS removed, redundant::BIGINT AS redundant,
       unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost, toxic_lost::BIGINT AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM sums
