FROM (${winning_reports}) SEMI JOIN sourcing USING (item, dest, source)
