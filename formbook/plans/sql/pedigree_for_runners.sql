-- uses: extract_pedigree, starts_in_years
SELECT * FROM extract_pedigree SEMI JOIN starts_in_years USING (ketto_toroku_bango)
