WITH requests AS (
    SELECT DISTINCT *, list_filter(string_split(path, '/'), lambda s: s != '') AS segments
    FROM edge_requests
), blocks AS (
    -- Every well-formed address or range as the binary digits of its network part.
    SELECT text, left(array_to_string(list_transform(string_split(split_part(text, '/', 1), '.'),
                          lambda octet: lpad(bin(try_cast(octet AS INT)), 8, '0')), ''),
                      coalesce(try_cast(split_part(text, '/', 2) AS INT), 32)) AS bits
    FROM (SELECT source_ip AS text FROM edge_requests
          UNION SELECT unnest(ip.cidrs) FROM config_rules)
    WHERE regexp_full_match('.' || text,
                            '(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){4}(/(3[0-2]|[12]?\d))?')
), inside AS (
    SELECT address.text AS address, list(network.text) AS networks
    FROM blocks address JOIN blocks network ON starts_with(address.bits, network.bits)
    WHERE address.text NOT LIKE '%/%'
      AND network.text IN (SELECT unnest(ip.cidrs) FROM config_rules)
    GROUP BY address.text
), applying AS (
    SELECT request_id, min(rule_id) FILTER (ip.effect = 'Deny') AS denied_by,
           min(rule_id) FILTER (ip.effect = 'Allow') AS allowed_by
    FROM requests
    JOIN config_rules ON kind = 'ip' AND rule_set = site
    LEFT JOIN inside ON address = source_ip
    WHERE ip.operator IS NULL
       OR ip.operator = if(list_has_any(ip.cidrs, networks), 'IpAddress', 'NotIpAddress')
    GROUP BY request_id
), decided AS (
    SELECT *, CASE WHEN denied_by IS NOT NULL THEN 'deny'
                   WHEN allowed_by IS NOT NULL THEN 'allow' ELSE 'implicit_deny' END AS decision
    FROM requests LEFT JOIN applying USING (request_id)
)
SELECT request_id, site, decision, coalesce(denied_by, allowed_by) AS rule_id
FROM decided
WHERE site IS NOT NULL
