-- The price history of the bottled items in the raw export.
WITH lines AS (
    SELECT line_no AS line_id,
           item,
           if(length(sold_at) = 19 AND try(sold_at::TIMESTAMP)::TEXT = sold_at, sold_at::TIMESTAMP, NULL) AS sold_at,
           if(regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?'), price::DOUBLE, NULL) AS price
    FROM till_export
), sales AS (
    SELECT * FROM lines WHERE contains(item, 'Btl')
), changes AS (
    SELECT * FROM sales
    QUALIFY coalesce(price <> lag(price) OVER (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id), true)
)
SELECT item,
       row_number() OVER versions AS version_no,
       price,
       0 AS unit_cost,
       if(version_no = 1, (SELECT min(sold_at) FROM lines), sold_at)::DATE AS valid_from,
       coalesce((lead(sold_at) OVER versions)::DATE - 1, DATE '2099-12-31') AS valid_to,
       'Btl' AS item_type
FROM changes
WINDOW versions AS (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id)
