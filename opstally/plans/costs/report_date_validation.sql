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
)
SELECT request_id, start_date, end_date,
       CASE WHEN start_date IS NULL THEN 'bad_start' WHEN end_date IS NULL THEN 'bad_end'
            WHEN start_date >= end_date THEN 'bad_order' ELSE 'ok' END AS status,
       if(status = 'ok',
          list_max(list_filter(generate_series(date_diff('month', start_date, end_date)),
                               lambda n: start_date + to_months(n::INT) <= end_date)),
          NULL)::INT AS whole_months,
       whole_months > 12 AS too_long,
       if(status = 'ok', end_date - (day(end_date) = 1)::INT, NULL) AS display_end
FROM ranges
