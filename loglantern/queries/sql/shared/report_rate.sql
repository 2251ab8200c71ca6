-- A group's error percentage as a report shows it: the exact quotient, halves away from zero.
((20000 * count(*) FILTER (status_code >= 400) + count(*)) // (2 * count(*))) / 100::DOUBLE
