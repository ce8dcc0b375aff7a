WITH images AS (
    SELECT resource_id, image.repository, image.tag,
           if(image.tag != '',
              row_number() OVER (
                  PARTITION BY account_id, region_name, image.repository, image.tag != ''
                  ORDER BY created_at DESC, resource_id),
              NULL)::INT AS rank
    FROM resource_inventory
    WHERE kind = 'image'
)
SELECT *, coalesce(rank > 10, false) AS expired FROM images
