-- The price history of the bottled items once all updates are applied.
WITH deciding AS (
    SELECT * FROM till_updates QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY update_id DESC) = 1
), merged AS (
    SELECT * FROM till_lines ANTI JOIN deciding USING (line_id)
    UNION ALL
    SELECT line_id, sold_at, day_date, item, price, table_no, payment FROM deciding WHERE change_kind <> 'void'
), sales AS (
    SELECT line_id, item, sold_at, if(isnan(price), NULL, price) AS price FROM merged WHERE contains(item, 'Btl')
), changes AS (
    SELECT * FROM sales
    QUALIFY coalesce(price <> lag(price) OVER (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id), true)
)
SELECT item,
       row_number() OVER versions AS version_no,
       price,
       0 AS unit_cost,
       if(version_no = 1, (SELECT min(sold_at) FROM merged), sold_at)::DATE AS valid_from,
       coalesce((lead(sold_at) OVER versions)::DATE - 1, DATE '2099-12-31') AS valid_to,
       'Btl' AS item_type
FROM changes
WINDOW versions AS (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id)
