SELECT CASE WHEN len(octets) = 4 AND list_bool_and([
                   coalesce(TRY_CAST(octet AS UTINYINT)::VARCHAR = octet, false) FOR octet IN octets])
            THEN array_to_string(octets[:3], '.') || '.0/24' END AS subnet,
       count(*) AS total_requests, count(*) FILTER (status_code >= 400) AS error_count,
       count(DISTINCT client_ip) AS client_count,
       count(DISTINCT client_ip) FILTER (status_code >= 400) AS failing_clients
FROM (SELECT *, string_split(client_ip, '.') AS octets FROM api_logs)
GROUP BY 1
