SELECT server, (ts AT TIME ZONE 'UTC')::DATE AS log_date, count(*) FILTER (kept) AS kept_rows,
       count(*) FILTER (NOT kept) AS expired_rows, min(ts) FILTER (kept) AS oldest_kept
FROM (SELECT *, ts >= TIMESTAMPTZ '2025-05-25 06:00:00+00' AS kept FROM socket_events)
GROUP BY 1, 2
