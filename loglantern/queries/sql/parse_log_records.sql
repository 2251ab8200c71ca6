SELECT *, coalesce(status_code >= 400, false)::INTEGER AS is_error
FROM {{records}}
