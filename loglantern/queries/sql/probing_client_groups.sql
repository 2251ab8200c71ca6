WITH RECURSIVE probes AS MATERIALIZED (
  SELECT DISTINCT client_ip, endpoint
  FROM api_logs ANTI JOIN (FROM api_logs WHERE status_code BETWEEN 200 AND 399) USING (endpoint)
  WHERE status_code = 404 AND client_ip IS NOT NULL AND endpoint IS NOT NULL
), links AS MATERIALIZED (
  SELECT DISTINCT a.client_ip, b.client_ip AS other FROM probes AS a JOIN probes AS b USING (endpoint)
), reached AS (
  SELECT client_ip, count(*) AS probed_paths, client_ip AS member FROM probes GROUP BY client_ip
  UNION
  SELECT r.client_ip, r.probed_paths, l.other
  FROM reached AS r JOIN links AS l ON l.client_ip = r.member
)
SELECT client_ip, probed_paths, min(member) AS group_id, count(*) AS group_size
FROM reached
GROUP BY client_ip, probed_paths
