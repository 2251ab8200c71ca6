-- A group's mean latency as a report shows it: the exact quotient, halves away from zero.
sign(sum(response_time_ms))
* ((200 * abs(sum(response_time_ms)) + count(response_time_ms)) // (2 * count(response_time_ms)))
/ 100::DOUBLE
