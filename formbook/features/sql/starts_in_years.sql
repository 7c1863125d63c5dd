-- The joined starts of the default year range, with their running style.
-- uses: joined_starts
SELECT *,
    CASE
        WHEN corner1 <= 3 THEN '先行'
        WHEN corner1 > 3 AND up_rate > 0.2 THEN '差し'
        WHEN corner1 > 3 AND up_rate <= 0.2 THEN '追込'
        ELSE '不明'
    END AS running_style
FROM joined_starts
WHERE kaisai_nen BETWEEN '2010' AND '2023'
