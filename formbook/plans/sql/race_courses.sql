-- uses: typed_races
SELECT race_id, keibajo_code, course_name
FROM typed_races WHERE kaisai_nen BETWEEN '2010' AND '2023'
