-- uses: jockey_groups
SELECT * FROM jockey_groups
