-- The price history per name core that contains 'btl', under the core's commonest spelling.
WITH cored AS (
    SELECT *, regexp_replace(lower(item), '[^\p{L}\p{N}]', '', 'g') AS core FROM till_lines
), standards AS (
    SELECT core, item
    FROM cored
    WHERE contains(core, 'btl')
    GROUP BY core, item
    QUALIFY row_number() OVER (PARTITION BY core ORDER BY count(*) DESC, item) = 1
), sales AS (
    SELECT line_id, standards.item, sold_at, if(isnan(price), NULL, price) AS price
    FROM cored JOIN standards USING (core)
), changes AS (
    SELECT * FROM sales
    QUALIFY coalesce(price <> lag(price) OVER (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id), true)
)
SELECT item,
       row_number() OVER versions AS version_no,
       price,
       if(version_no = 1, (SELECT min(sold_at) FROM till_lines), sold_at)::DATE AS valid_from,
       coalesce((lead(sold_at) OVER versions)::DATE - 1, DATE '2099-12-31') AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id)
