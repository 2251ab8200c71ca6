SELECT coalesce(strftime("timestamp", '%Y-%m-%d-%H-00'), 'undated') AS batch_id, *
FROM {{logs}}
