-- uses: sales
WITH RECURSIVE connections AS (
    SELECT *, struct_pack(order_id, line_number) AS contract FROM sales
    WHERE event_code = 'ET_CONN_UPFR' AND line_number IS NOT NULL
), holdings AS (
    SELECT DISTINCT * FROM (
        SELECT contract, unnest(['sim', 'device', 'device', 'number', 'number']) AS kind,
               trim(unnest([iccid, imei1, imei2, msisdn, portin_msisdn]), ' ') AS identifier
        FROM connections
    ) WHERE regexp_full_match(identifier, '[0-9]*[1-9][0-9]*')
), links AS (
    SELECT DISTINCT a.contract AS one, b.contract AS other FROM holdings a JOIN holdings b USING (kind, identifier)
), reachable AS (
    SELECT DISTINCT contract, contract AS other FROM connections
    UNION
    SELECT contract, links.other FROM reachable JOIN links ON links.one = reachable.other
), members AS (
    SELECT contract, min(other) AS first_contract, count(*) AS group_size FROM reachable GROUP BY contract
)
SELECT DISTINCT order_id, line_number, first_contract.order_id AS group_order_id,
       first_contract.line_number AS group_line_number, group_size,
       count(DISTINCT partner_code) OVER (PARTITION BY first_contract) AS partner_count
FROM connections JOIN members USING (contract)
