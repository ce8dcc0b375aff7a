WITH pages AS (
    SELECT DISTINCT * EXCLUDE (body), if(json_valid(body), body, NULL)::JSON AS response
    FROM cost_pages
), periods AS (
    SELECT * EXCLUDE (response), unnest(json_extract(response, '$.ResultsByTime[*]')) AS result
    FROM pages
), entries AS (
    SELECT * EXCLUDE (result), unnest(json_extract(result, '$.Groups[*]')) AS entry,
           json_extract_string(result, ['$.TimePeriod.Start', '$.TimePeriod.End']) AS bounds
    FROM periods
), cost_groups AS (
    SELECT *, json_extract_string(entry, '$.Keys[*]') AS keys,
           list_transform(bounds, lambda d:
               if(regexp_full_match(d, '\d{4}-\d\d-\d\d'), try_cast(d AS DATE), NULL)) AS dates,
           list_transform(
               json_extract_string(entry, ['$.Metrics.AmortizedCost.Amount',
                                           '$.Metrics.UnblendedCost.Amount',
                                           '$.Metrics.UsageQuantity.Amount']),
               lambda a: if(regexp_full_match(a, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?'),
                            try_cast(a AS DECIMAL(28, 10)), NULL)) AS amounts
    FROM entries
), usable AS (
    SELECT fetch_id, dates[1] AS period, keys[2] AS account_id, sum(amounts[2]) AS amount
    FROM cost_groups
    WHERE layout = 'service_account' AND len(keys) = 2 AND list_count(keys) = 2
      AND dates[1] IS NOT NULL AND amounts[2] IS NOT NULL
    GROUP BY ALL
), accounts AS (
    SELECT fetch_id, account_id,
           row_number() OVER (PARTITION BY fetch_id ORDER BY sum(amount) DESC, account_id) AS rank
    FROM usable GROUP BY fetch_id, account_id
), bars AS (
    SELECT fetch_id, period, trunc(sum(amount))::HUGEINT AS bar FROM usable GROUP BY ALL
), listings AS (
    SELECT costs.fetch_id, min(listing.fetch_id) AS listing_id
    FROM pages AS costs JOIN pages AS listing
      ON listing.account_id = costs.account_id AND listing.fetch_id > costs.fetch_id
    WHERE costs.layout = 'service_account' AND listing.layout = 'account_list'
    GROUP BY ALL
), listed AS (
    SELECT fetch_id, page_no, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (SELECT *, json_extract(response, '$.Accounts[*]') AS items FROM pages)
    WHERE layout = 'account_list'
), names AS (
    SELECT fetch_id AS listing_id, item ->> '$.Id' AS account_id, item ->> '$.Name' AS name
    FROM listed
    QUALIFY row_number() OVER (PARTITION BY fetch_id, account_id
                               ORDER BY page_no DESC, position DESC) = 1
)
SELECT fetch_id, account_id, period, coalesce(name, account_id) AS account_name, rank,
       coalesce(amount, 0) AS cost, strftime(period, '%b %Y') AS month_label,
       '$' || format('{:,}', bar) AS bar_label
FROM accounts
JOIN bars USING (fetch_id)
LEFT JOIN usable USING (fetch_id, account_id, period)
LEFT JOIN listings USING (fetch_id)
LEFT JOIN names USING (listing_id, account_id)
