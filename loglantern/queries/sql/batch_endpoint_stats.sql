SELECT * FROM {{batch_stats}}
