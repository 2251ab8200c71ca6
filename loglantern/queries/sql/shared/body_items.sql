-- The elements of `body`, or null unless it is a JSON array.
CASE WHEN json_valid(body) THEN
  CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
END
