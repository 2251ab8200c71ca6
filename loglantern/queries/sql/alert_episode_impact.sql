SELECT endpoint, rule, started_at, ended_at, count(client_ip) AS client_count,
       count(client_ip) FILTER (hit > 0) AS clients_hit, sum(hit)::BIGINT AS requests_hit,
       max(hit) FILTER (client_ip IS NOT NULL) / nullif(sum(hit), 0) AS top_client_share
FROM (
  SELECT e.endpoint, rule, started_at, ended_at, client_ip,
         count(*) FILTER (CASE rule WHEN 'HIGH_ERROR_RATE' THEN status_code >= 400
                                    ELSE response_time_ms > 500 END) AS hit
  FROM {{episodes}} AS e
  JOIN {{logs}} AS l
    ON l.endpoint IS NOT DISTINCT FROM e.endpoint
   AND l."timestamp" >= started_at AND l."timestamp" < ended_at
  GROUP BY ALL
)
GROUP BY endpoint, rule, started_at, ended_at
