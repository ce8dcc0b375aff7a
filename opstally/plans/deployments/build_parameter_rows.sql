-- DuckDB respells numbers such as 1.50, which the job keeps as written.
WITH objects AS (
    SELECT DISTINCT event_id, if(json_valid(parameters), parameters, NULL)::JSON AS object
    FROM repo_events
)
SELECT event_id, key AS parameter_key,
       row_number() OVER (PARTITION BY event_id ORDER BY key)::INT AS position,
       arg_max(coalesce(value ->> '$', 'null'), id) AS parameter_value
FROM objects, LATERAL json_each(object)
WHERE json_type(object) = 'OBJECT'
GROUP BY event_id, key
