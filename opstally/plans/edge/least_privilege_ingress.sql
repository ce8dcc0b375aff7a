WITH rules AS (
    SELECT resource_id AS group_id, unnest(ingress) AS rule,
           generate_subscripts(ingress, 1)::INT AS rule_no
    FROM resource_inventory WHERE kind = 'security_group'
), blocks AS (
    -- Every well-formed address or range as the binary digits of its network part.
    SELECT text, left(array_to_string(list_transform(string_split(split_part(text, '/', 1), '.'),
                          lambda octet: lpad(bin(try_cast(octet AS INT)), 8, '0')), ''),
                      coalesce(try_cast(split_part(text, '/', 2) AS INT), 32)) AS bits
    FROM (SELECT source_ip AS text FROM edge_requests UNION SELECT rule.cidr FROM rules)
    WHERE regexp_full_match('.' || text,
                            '(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){4}(/(3[0-2]|[12]?\d))?')
), compared AS (
    SELECT request_id, group_id, rule_no, protocol, port,
           if(starts_with(address.bits, network.bits), address.bits, NULL) AS bits_inside,
           if(rule.source_group = source_group, source_group, NULL) AS from_group
    FROM edge_requests JOIN rules USING (group_id)
    LEFT JOIN blocks address ON address.text = source_ip AND address.text NOT LIKE '%/%'
    LEFT JOIN blocks network ON network.text = rule.cidr
    WHERE rule.protocol = protocol AND port BETWEEN rule.from_port AND rule.to_port
), admitted AS (
    FROM compared
    WHERE bits_inside IS NOT NULL OR from_group IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rule_no) = 1
), used AS (
    SELECT group_id, rule_no, count(*) AS flows, min(protocol) AS protocol, min(port) AS from_port,
           max(port) AS to_port, min(from_group) AS source_group,
           min(bits_inside) AS low, max(bits_inside) AS high
    FROM admitted
    GROUP BY group_id, rule_no
), shared AS (
    SELECT *, len(list_filter(range(1, 33), lambda n: left(low, n) = left(high, n))) AS digits
    FROM used
)
SELECT group_id, rule_no, coalesce(flows, 0) AS flows, protocol, from_port, to_port,
       if(low IS NULL, NULL, array_to_string(list_transform([1, 9, 17, 25], lambda first:
           ('0b' || substr(rpad(left(low, digits), 32, '0'), first, 8))::INT), '.')
           || '/' || digits) AS cidr,
       source_group
FROM rules LEFT JOIN shared USING (group_id, rule_no)
