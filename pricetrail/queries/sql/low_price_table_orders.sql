-- The items sold at each table and trading day where the checked item went below its floor.
SELECT day_date,
       table_no,
       item,
       count(*) AS line_count,
       min(price) FILTER (isfinite(price)) AS low_price,
       max(price) FILTER (isfinite(price)) AS high_price
FROM till_lines
SEMI JOIN (SELECT * FROM till_lines WHERE item = 'Drovnash Ember Btl' AND price < 80) USING (day_date, table_no)
WHERE item IS NOT NULL
GROUP BY ALL
