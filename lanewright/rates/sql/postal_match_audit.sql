SELECT source, dest,
       (SELECT count(DISTINCT rate_id) FROM lane_rates
        WHERE source_pc = a.postalcode AND dest_pc = b.postalcode) AS raw_rates,
       (SELECT count(DISTINCT rate_id) FROM lane_rates
        WHERE source_pc = lpad(a.postalcode, 5, '0')
          AND dest_pc = lpad(b.postalcode, 5, '0')) AS site_padded_rates,
       (SELECT count(DISTINCT rate_id) FROM (${padded_quotes})
        WHERE source_pc = lpad(a.postalcode, 5, '0')
          AND dest_pc = lpad(b.postalcode, 5, '0')) AS both_padded_rates
FROM (${lanes_in_use})
JOIN loc_master a ON a.loc = source
JOIN loc_master b ON b.loc = dest
WHERE raw_rates <> site_padded_rates OR site_padded_rates <> both_padded_rates
