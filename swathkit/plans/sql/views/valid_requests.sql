SELECT * FROM checked_requests WHERE fault IS NULL
