-- A group's mean latency as a snapshot holds it: the double, rounded by its binary value.
printf('%.2f', sum(response_time_ms)::DOUBLE / count(response_time_ms))::DOUBLE
