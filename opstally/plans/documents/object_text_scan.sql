SELECT bucket, object_key, string_split(object_key, '/')[-1] AS file_name,
       octet_length(content) AS size_bytes, try(decode(content)) IS NOT NULL AS is_utf8,
       try(decode(content)) AS text
FROM stored_objects
