WITH no_routes AS (FROM sourcing WHERE false)
FROM (WITH sourcing AS (FROM no_routes) FROM (${added_routes}))
