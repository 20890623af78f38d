-- The history of each bottled item's most frequent price per date.
WITH days AS (
    SELECT item, sold_at::DATE AS sale_date, price
    FROM till_lines
    WHERE contains(item, 'Btl') AND sold_at IS NOT NULL AND isfinite(price)
    GROUP BY item, sale_date, price
    QUALIFY row_number() OVER (PARTITION BY item, sale_date ORDER BY count(*) DESC, price) = 1
), changes AS (
    SELECT * FROM days QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY item ORDER BY sale_date)
)
SELECT item,
       row_number() OVER versions AS version_no,
       price,
       CASE WHEN version_no = 1 THEN (SELECT min(sold_at)::DATE FROM till_lines) ELSE sale_date END AS valid_from,
       coalesce(lead(sale_date) OVER versions - 1, DATE '2099-12-31') AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY item ORDER BY sale_date)
