-- Every named line with the price before it.
WITH sales AS (
    SELECT line_id, item, sold_at, if(isnan(price), NULL, price) AS price FROM till_lines WHERE item IS NOT NULL
)
SELECT line_id,
       item,
       row_number() OVER in_order AS sale_no,
       sold_at::DATE AS sale_date,
       price,
       lag(price) OVER in_order AS previous_price,
       coalesce(price <> previous_price, true) AS changed
FROM sales
WINDOW in_order AS (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id)
