SELECT from_endpoint, after_error, to_endpoint, count(*) AS transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_endpoint, after_error) AS share
FROM (
  SELECT endpoint AS from_endpoint, coalesce(status_code >= 400, false) AS after_error,
         lead(endpoint) OVER in_order AS to_endpoint,
         lead("timestamp") OVER in_order <= "timestamp" + INTERVAL 30 MINUTE AS soon
  FROM {{logs}}
  WHERE client_ip IS NOT NULL AND "timestamp" IS NOT NULL AND endpoint IS NOT NULL
  WINDOW in_order AS (PARTITION BY client_ip ORDER BY "timestamp", endpoint, after_error)
)
WHERE soon
GROUP BY 1, 2, 3
