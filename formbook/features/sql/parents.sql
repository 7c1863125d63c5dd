-- Each known horse's smallest known sire, dam and broodmare sire.
SELECT ketto_toroku_bango,
    min(ketto_joho_01a) FILTER (trim(ketto_joho_01a, '0 ') <> '') AS sire_id,
    min(ketto_joho_02a) FILTER (trim(ketto_joho_02a, '0 ') <> '') AS dam_id,
    min(ketto_joho_03a) FILTER (trim(ketto_joho_03a, '0 ') <> '') AS broodmare_sire_id
FROM pedigree
WHERE trim(ketto_toroku_bango, '0 ') <> ''
GROUP BY ALL
