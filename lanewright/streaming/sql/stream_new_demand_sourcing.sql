SELECT * EXCLUDE (step) FROM (${added_routes}) WHERE step IN (2, 3)
