WITH top_clients AS (
  SELECT count(*) AS n FROM api_logs GROUP BY client_ip HAVING bool_or(status_code >= 400)
  ORDER BY count(*) FILTER (status_code >= 400) DESC, client_ip NULLS FIRST LIMIT 10
)
SELECT 'overall_error_rate' AS report, 1::BIGINT AS row_count, count(*) AS requests_covered
FROM api_logs
UNION ALL
SELECT 'endpoint_error_rates', count(*), sum(n)::BIGINT
FROM (SELECT count(*) AS n FROM api_logs GROUP BY endpoint)
UNION ALL
SELECT 'slowest_endpoints', count(*), NULL FROM (SELECT DISTINCT endpoint FROM api_logs)
UNION ALL
SELECT 'status_code_distribution', count(*), sum(n)::BIGINT
FROM (SELECT count(*) AS n FROM api_logs GROUP BY status_code)
UNION ALL
SELECT 'traffic_by_hour', count(*), sum(n)::BIGINT
FROM (SELECT count(*) AS n FROM {{logs}} GROUP BY hour("timestamp"))
UNION ALL
SELECT 'top_error_clients', count(*), sum(n)::BIGINT FROM top_clients
