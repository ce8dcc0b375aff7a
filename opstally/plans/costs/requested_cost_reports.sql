WITH typed AS (
    SELECT request_id, report, (requested_at AT TIME ZONE 'UTC')::DATE AS today,
           list_transform(
               list_transform([report.start_date, report.end_date],
                              lambda d: regexp_replace(d, '[^\x00-\x7F]', '', 'g')),
               lambda d: if(regexp_full_match(d, '\d{4}-\d\d?-\d\d?') AND d NOT LIKE '0000%',
                            try_cast(d AS DATE), NULL)) AS given
    FROM job_requests
    WHERE kind = 'report'
), ranges AS (
    SELECT request_id, coalesce(nullif(report.account_id, ''), 'organization_summary') AS scope,
           if(report.start_date IS NULL, (today - INTERVAL 6 MONTH)::DATE, given[1]) AS start_date,
           if(report.end_date IS NULL, today, given[2]) AS end_date
    FROM typed
), daily AS (
    SELECT coalesce(account_id, 'organization_summary') AS owner, usage_date, service,
           sum(amortized_cost) AS cost
    FROM cost_ledger GROUP BY usage_date, service, ROLLUP (account_id)
)
SELECT request_id, scope, start_date, end_date, coalesce(sum(cost), 0) AS total_cost,
       count(DISTINCT service) AS service_count,
       total_cost::DOUBLE / greatest(date_diff('month', start_date, end_date), 1)
           AS average_monthly_cost,
       scope || strftime(end_date - (day(end_date) = 1)::INT, '/%Y/%m') AS folder
FROM ranges
LEFT JOIN daily ON owner = scope AND usage_date >= start_date AND usage_date < end_date
WHERE start_date < end_date
GROUP BY request_id, scope, start_date, end_date
