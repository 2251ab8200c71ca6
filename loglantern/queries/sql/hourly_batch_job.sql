SELECT *, (error_rate > 30)::INTEGER + coalesce(avg_response_time_ms > 500, false)::INTEGER
            AS alert_count
FROM {{batch_stats}}
