SELECT * FROM results WHERE kaisai_nen BETWEEN '2010' AND '2023'
