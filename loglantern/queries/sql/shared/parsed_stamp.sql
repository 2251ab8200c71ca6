-- The text in `stamp` as a UTC timestamp, or null.
CASE
  WHEN regexp_full_match(
    stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
  THEN make_timestamp(epoch_us(TRY_CAST(
    CASE WHEN regexp_matches(stamp, '(Z|[+-]\d\d:\d\d)$') THEN stamp ELSE stamp || 'Z' END
    AS TIMESTAMPTZ)))
END
