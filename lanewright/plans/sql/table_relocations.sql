SELECT DISTINCT i.item, r.plant AS dest, r.loc AS source, 'TPM_RELOC' AS sourcing
FROM site_rules r
JOIN item_master i ON i.u_materialcode = r.matcode
SEMI JOIN sku a ON a.item = i.item AND a.loc = r.loc
SEMI JOIN sku b ON b.item = i.item AND b.loc = r.plant
SEMI JOIN loc_master l ON l.loc = r.plant AND l.loc_type IN (2, 4)
SEMI JOIN production_yield p
    ON p.outputitem = i.item AND p.loc = r.plant AND p.productionmethod IS NOT NULL
WHERE r.kind = 'RELOC'
