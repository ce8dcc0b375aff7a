WITH security_groups AS (
    SELECT resource_id AS group_id, ingress FROM resource_inventory WHERE kind = 'security_group'
), rules AS (
    SELECT group_id, unnest(ingress) AS rule, generate_subscripts(ingress, 1)::INT AS position
    FROM security_groups
), blocks AS (
    -- Every well-formed address or range as the binary digits of its network part.
    SELECT text, left(array_to_string(list_transform(string_split(split_part(text, '/', 1), '.'),
                          lambda octet: lpad(bin(try_cast(octet AS INT)), 8, '0')), ''),
                      coalesce(try_cast(split_part(text, '/', 2) AS INT), 32)) AS bits
    FROM (SELECT source_ip AS text FROM edge_requests
          UNION SELECT rule.cidr FROM rules)
    WHERE regexp_full_match('.' || text,
                            '(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){4}(/(3[0-2]|[12]?\d))?')
), inside AS (
    SELECT address.text AS address, list(network.text) AS networks
    FROM blocks address JOIN blocks network ON starts_with(address.bits, network.bits)
    WHERE address.text NOT LIKE '%/%' AND network.text IN (SELECT rule.cidr FROM rules)
    GROUP BY address.text
), admitted AS (
    SELECT request_id, min(position) AS rule_no
    FROM edge_requests JOIN rules USING (group_id) LEFT JOIN inside ON address = source_ip
    WHERE rule.protocol = protocol AND port BETWEEN rule.from_port AND rule.to_port
      AND (list_contains(networks, rule.cidr) OR rule.source_group = source_group)
    GROUP BY request_id
)
SELECT DISTINCT request_id, group_id,
       CASE WHEN rule_no IS NOT NULL THEN 'admitted'
            WHEN group_id IN (SELECT group_id FROM security_groups) THEN 'rejected'
            ELSE 'unknown_group' END AS decision,
       rule_no
FROM edge_requests LEFT JOIN admitted USING (request_id)
