-- The price history of every item, once under each serving tag that it contains.
WITH sales AS (
    SELECT line_id, item, sold_at, if(isnan(price), NULL, price) AS price FROM till_lines
), changes AS (
    SELECT * FROM sales
    QUALIFY coalesce(price <> lag(price) OVER (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id), true)
)
SELECT item,
       row_number() OVER versions AS version_no,
       price,
       0 AS unit_cost,
       if(version_no = 1, (SELECT min(sold_at) FROM till_lines), sold_at)::DATE AS valid_from,
       coalesce((lead(sold_at) OVER versions)::DATE - 1, DATE '2099-12-31') AS valid_to,
       item_type
FROM changes
JOIN (VALUES ('Btl'), ('Gls'), ('Pint')) AS tags (item_type) ON contains(item, item_type)
WINDOW versions AS (PARTITION BY item_type, item ORDER BY sold_at NULLS LAST, line_id)
