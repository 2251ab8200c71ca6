SELECT * EXCLUDE (is_newest, is_last_of_hour) FROM {{snapshot_stats}} WHERE is_newest
