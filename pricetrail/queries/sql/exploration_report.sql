-- Line counts per item in each section of the exploration of the raw export.
WITH lines AS (
    SELECT * FROM till_export WHERE item NOT IN ('', 'NA', 'N/A', 'NaN', 'null')
), day_counts AS (
    SELECT item, count(*) AS line_count FROM lines WHERE day_date = '2025-05-08' GROUP BY item
)
SELECT 'low_price' AS section, item, count(*) AS line_count
FROM lines
WHERE item = 'Drovnash Ember Btl' AND if(regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?'), price::DOUBLE, NULL) < 80
GROUP BY item
UNION ALL
(SELECT 'top_all', item, count(*) FROM lines GROUP BY item ORDER BY count(*) DESC, item LIMIT 20)
UNION ALL
(SELECT 'top_day', item, line_count FROM day_counts ORDER BY line_count DESC, item LIMIT 50)
UNION ALL
SELECT 'drilldown', item, line_count FROM day_counts WHERE item IN (SELECT item FROM item_watchlist)
