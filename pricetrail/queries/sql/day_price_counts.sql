-- Regular lines per item, date and price, ranked by frequency.
WITH counts AS (
    SELECT item, sold_at::DATE AS sale_date, price, count(*) AS line_count
    FROM till_lines
    WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price)
      AND (table_no IN (100, 200) OR payment = 'Credit') IS NOT TRUE
    GROUP BY ALL
)
SELECT item,
       sale_date,
       (row_number() OVER (PARTITION BY item, sale_date ORDER BY line_count DESC, price))::INT AS price_rank,
       price,
       line_count,
       (sum(line_count) OVER (PARTITION BY item, sale_date))::BIGINT AS day_lines
FROM counts
