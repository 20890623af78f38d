-- For each bottle and calendar day, the most frequent price among the changes of the latest day that had any.
WITH calendar AS (
    SELECT generate_series(min(day_date), max(day_date), INTERVAL 1 DAY) AS days FROM till_lines
), sales AS (
    SELECT line_id, item, sold_at, if(isnan(price), NULL, price) AS price
    FROM till_lines
    WHERE contains(item, 'Btl') AND (table_no IN (100, 200) OR payment = 'Credit') IS NOT TRUE
), changes AS (
    SELECT * FROM sales
    QUALIFY coalesce(price <> lag(price) OVER (PARTITION BY item ORDER BY sold_at NULLS LAST, line_id), true)
), modes AS (
    SELECT item, sold_at::DATE AS sale_date, price
    FROM changes
    WHERE price IS NOT NULL
    GROUP BY item, sale_date, price
    QUALIFY row_number() OVER (PARTITION BY item, sale_date ORDER BY count(*) DESC, price) = 1
), grid AS (
    SELECT item, unnest((SELECT days FROM calendar))::DATE AS sale_date
    FROM (SELECT DISTINCT item FROM till_lines WHERE contains(item, 'Btl'))
)
SELECT item, sale_date, last_value(price IGNORE NULLS) OVER (PARTITION BY item ORDER BY sale_date) AS price
FROM grid LEFT JOIN modes USING (item, sale_date)
