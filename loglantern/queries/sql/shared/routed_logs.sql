-- The log table with each endpoint folded into its route.
SELECT * EXCLUDE (path),
       CASE WHEN endpoint IS NOT NULL THEN concat('/', array_to_string([
         CASE WHEN regexp_full_match(segment, '[0-9]+|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
              THEN '{id}' ELSE segment END
         FOR segment IN string_split(path, '/') IF segment <> ''], '/')) END AS route
FROM (
  SELECT *, translate(trim(regexp_extract(endpoint, '^[^?#]*'), ' '),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS path
  FROM {{logs}}
)
