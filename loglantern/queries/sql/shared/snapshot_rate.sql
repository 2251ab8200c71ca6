-- A group's error percentage as a snapshot holds it: the double, rounded by its binary value.
printf('%.2f', count(*) FILTER (status_code >= 400)::DOUBLE / count(*) * 100)::DOUBLE
