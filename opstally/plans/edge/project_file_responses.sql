WITH requests AS (
    SELECT DISTINCT *, list_filter(string_split(path, '/'), lambda s: s != '') AS segments
    FROM edge_requests
), keyed AS (
    SELECT request_id, segments[3] AS name,
           if(len(segments) >= 3 AND segments[1] = 'pki',
              'root-folder/pki/' || segments[2] || '/' || segments[3], NULL) AS object_key
    FROM requests WHERE path IS NOT NULL
), media_types(extension, media_type) AS (
    VALUES ('cer', 'application/pkix-cert'), ('crl', 'application/pkix-crl'),
           ('crt', 'application/x-x509-ca-cert'), ('css', 'text/css'), ('csv', 'text/csv'),
           ('der', 'application/x-x509-ca-cert'), ('gif', 'image/gif'), ('html', 'text/html'),
           ('jpeg', 'image/jpeg'), ('jpg', 'image/jpeg'), ('js', 'text/javascript'),
           ('json', 'application/json'), ('pdf', 'application/pdf'),
           ('pem', 'application/x-pem-file'), ('png', 'image/png'), ('svg', 'image/svg+xml'),
           ('txt', 'text/plain'), ('xml', 'application/xml'), ('yaml', 'application/yaml'),
           ('yml', 'application/yaml'), ('zip', 'application/zip')
)
SELECT request_id,
       CASE WHEN object_key IS NULL THEN 400 WHEN content IS NULL THEN 404 ELSE 200 END AS status,
       object_key,
       if(status = 200, coalesce(media_type, 'application/octet-stream'), NULL) AS content_type,
       if(status = 200, 'inline; filename="' || name || '"', NULL) AS disposition,
       to_base64(content) AS body
FROM keyed
LEFT JOIN (FROM stored_objects WHERE bucket = 'pki-files') USING (object_key)
LEFT JOIN media_types ON extension = lower(regexp_extract(ltrim(name, '.'), '\.([^.]+)$', 1))
