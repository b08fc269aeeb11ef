SELECT DISTINCT item, dest, source, 'TPM_RELOC' AS sourcing
FROM (${relocation_lanes_ranked})
WHERE chosen
