SELECT * FROM example_hits
