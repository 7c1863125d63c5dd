SELECT * FROM payouts WHERE kaisai_nen BETWEEN '2010' AND '2023'
