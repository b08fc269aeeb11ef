SELECT DISTINCT ON (demand_id) * FROM sku_demand WHERE qty > 0
