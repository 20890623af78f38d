-- One row per run of equal prices of each bottled item.
WITH sales AS (
    SELECT line_id, item, sold_at, if(isnan(price), NULL, price) AS price FROM till_lines WHERE contains(item, 'Btl')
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
       'Btl' AS item_type
FROM changes
WINDOW versions AS (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id)
