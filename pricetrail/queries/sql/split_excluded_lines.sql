-- Totals per reason for exclusion and trading month.
SELECT CASE WHEN table_no = 100 THEN 'table_100'
            WHEN table_no = 200 THEN 'table_200'
            WHEN payment = 'Credit' THEN 'credit'
            ELSE 'kept' END AS reason,
       coalesce(strftime(day_date, '%Y-%m'), 'unknown') AS trading_month,
       count(*) AS line_count,
       count(DISTINCT item) AS item_count,
       sum(price) FILTER (isfinite(price)) AS price_sum
FROM till_lines
GROUP BY ALL
