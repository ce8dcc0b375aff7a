WITH keyed AS (
    SELECT DISTINCT request_id, unnest(['raw', 'prefix']) AS mode,
           unnest([ltrim(path, '/'), regexp_replace(ltrim(path, '/'), '^pki/', '')]) AS object_key
    FROM edge_requests WHERE path IS NOT NULL
)
SELECT request_id, mode, if(content IS NULL, 404, 200) AS status, object_key,
       CASE WHEN status = 404 THEN NULL
            WHEN mode = 'prefix' AND object_key LIKE '%.pem' THEN 'application/x-pem-file'
            ELSE 'application/x-x509-ca-cert' END AS content_type,
       if(status = 200, 'attachment; filename="' || string_split(object_key, '/')[-1] || '"', NULL)
           AS disposition,
       to_base64(content) AS body
FROM keyed LEFT JOIN (FROM stored_objects WHERE bucket = 'pki-files') USING (object_key)
