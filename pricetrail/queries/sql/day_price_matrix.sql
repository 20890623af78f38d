-- Every cell of the checked item's matrix of selling dates by prices.
WITH sales AS (
    SELECT line_id, sold_at::DATE AS sale_date, price
    FROM till_lines
    WHERE item = 'Drovnash Ember Btl' AND sold_at IS NOT NULL AND NOT isnan(price)
      AND (table_no IN (100, 200) OR payment = 'Credit') IS NOT TRUE
), cells AS (
    SELECT price, unnest((SELECT list(DISTINCT sale_date) FROM sales)) AS sale_date
    FROM (SELECT DISTINCT price FROM sales)
)
SELECT sale_date, (dense_rank() OVER (ORDER BY price))::INT AS column_no, price, count(line_id) AS line_count
FROM cells LEFT JOIN sales USING (sale_date, price)
GROUP BY sale_date, price
