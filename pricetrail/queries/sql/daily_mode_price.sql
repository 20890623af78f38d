-- The most frequent price among each date's changes to a bottle's regular price.
WITH sales AS (
    SELECT line_id, item, sold_at, if(isnan(price), NULL, price) AS price
    FROM till_lines
    WHERE contains(item, 'Btl') AND (table_no IN (100, 200) OR payment = 'Credit') IS NOT TRUE
), changes AS (
    SELECT * FROM sales
    QUALIFY coalesce(price <> lag(price) OVER (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id), true)
)
SELECT item, sold_at::DATE AS sale_date, price
FROM changes
WHERE sold_at IS NOT NULL AND price IS NOT NULL
GROUP BY item, sale_date, price
QUALIFY row_number() OVER (PARTITION BY item, sale_date ORDER BY count(*) DESC, price) = 1
