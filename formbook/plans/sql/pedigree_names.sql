-- uses: extract_pedigree
SELECT ketto_toroku_bango, bamei, sire_name, dam_name, broodmare_sire_name FROM extract_pedigree
