WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT letter FROM letters
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS filter,
           list_slice(string_split(filter_order, ''), 1, step - 1) AS earlier
    FROM orders, range(1, 6) AS numbers(step)
    WHERE length(filter_order) = 5
),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
    WHERE doc_id IS NOT NULL
),
judged AS (
    SELECT part,
           list_filter([
               CASE WHEN len(words) < 200 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) THEN 'C' END,
               CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
           ], lambda letter: letter IS NOT NULL) AS failed,
           EXISTS (FROM labels WHERE labels.doc_id = texts.doc_id AND quality = 1) AS good,
           EXISTS (FROM labels WHERE labels.doc_id = texts.doc_id AND toxic = 1) AS toxic
    FROM texts
),
fates AS (
    SELECT *, list_contains(failed, filter) AS fails, list_has_any(failed, earlier) AS gone
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
),
counted AS (
    SELECT part, filter_order, step, filter,
           sum(if(NOT fails AND NOT gone, n, 0))::BIGINT AS kept,
           sum(if(fails AND NOT gone, n, 0))::BIGINT AS removed,
           sum(if(fails AND gone, n, 0))::BIGINT AS redundant,
           sum(if(fails AND len(failed) = 1, n, 0))::BIGINT AS unique_fails,
           sum(if(fails AND NOT gone AND good, n, 0))::BIGINT AS good_lost,
           sum(if(fails AND NOT gone AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (filter), (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley, filter
FROM counted
