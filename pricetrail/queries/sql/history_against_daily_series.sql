-- The calendar days on which a bottle's latest closing price differs from its daily series.
WITH calendar AS (
    SELECT generate_series(min(day_date), max(day_date), INTERVAL 1 DAY) AS days FROM till_lines
), sales AS (
    SELECT *, sold_at::DATE AS sale_date
    FROM till_lines
    WHERE contains(item, 'Btl') AND sold_at IS NOT NULL AND isfinite(price)
), closings AS (
    SELECT item, sale_date, price AS history_price
    FROM sales
    QUALIFY row_number() OVER (PARTITION BY item, sale_date ORDER BY sold_at DESC, line_id DESC) = 1
), changes AS (
    SELECT * FROM sales
    WHERE (table_no IN (100, 200) OR payment = 'Credit') IS NOT TRUE
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY item ORDER BY sold_at, line_id)
), modes AS (
    SELECT item, sale_date, price AS series_price
    FROM changes
    WHERE sale_date >= (SELECT min(day_date) FROM till_lines)
    GROUP BY item, sale_date, price
    QUALIFY row_number() OVER (PARTITION BY item, sale_date ORDER BY count(*) DESC, price) = 1
), grid AS (
    SELECT item, unnest((SELECT days FROM calendar))::DATE AS sale_date FROM (SELECT DISTINCT item FROM sales)
)
SELECT item, sale_date, history_price, series_price
FROM grid ASOF JOIN closings USING (item, sale_date) ASOF JOIN modes USING (item, sale_date)
WHERE history_price <> series_price
