WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
        if(len(words) < 50, 'A', '')
            || if(100 * len(list_distinct(words)) < 65 * len(words), 'B', '')
            || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', '')
            || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
            || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS bad
    FROM texts
),
kinds AS (SELECT part, failed, good, bad, count(*) AS n FROM judged GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5
),
fates AS (
    SELECT kinds.*, filter_order,
        coalesce(min(strpos(filter_order, x)) FILTER (contains(failed, x)), 6) AS removed_at
    FROM kinds, orders, letters
    GROUP BY ALL
),
steps AS (
    SELECT part, filter_order, x, strpos(filter_order, x)::INT AS step,
        sum(if(removed_at > strpos(filter_order, x), n, 0))::BIGINT AS kept,
        sum(if(removed_at = strpos(filter_order, x), n, 0))::BIGINT AS removed,
        sum(if(removed_at < strpos(filter_order, x) AND contains(failed, x), n, 0))::BIGINT
            AS redundant,
        sum(if(failed = x, n, 0))::BIGINT AS unique_fails,
        sum(if(removed_at = strpos(filter_order, x) AND good, n, 0))::BIGINT AS good_lost,
        sum(if(removed_at = strpos(filter_order, x) AND bad, n, 0))::BIGINT AS toxic_lost
    FROM fates, letters
    GROUP BY part, filter_order, x
)
SELECT * EXCLUDE (x), (sum(removed) OVER (PARTITION BY part, x))::BIGINT AS shapley, x AS "filter"
FROM steps
