SELECT * FROM {{batch_logs}}
