-- The current batches that are arrays of well-typed records.
SELECT bucket, batch_id, items
FROM (SELECT *, {{body_items}} AS items FROM {{raw_versions}} WHERE is_current)
WHERE batch_id IS NOT NULL AND len(list_filter(items, lambda item: NOT {{is_record}})) = 0
