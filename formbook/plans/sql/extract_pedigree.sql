SELECT * REPLACE (trim(bamei, ' ') AS bamei, trim(sire_name, ' ') AS sire_name,
    trim(dam_name, ' ') AS dam_name, trim(broodmare_sire_name, ' ') AS broodmare_sire_name)
FROM pedigree AS renamed (
    ketto_toroku_bango, bamei, seinengappi, seibetsu_code,
    sire_id, sire_name, dam_id, dam_name, broodmare_sire_id, broodmare_sire_name
)
