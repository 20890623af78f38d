-- Bottle sales against the closing price of their date, per month.
WITH sales AS (
    SELECT item, date_trunc('month', sold_at)::DATE AS month_start, price,
           first(price) OVER (PARTITION BY item, sold_at::DATE ORDER BY sold_at DESC, line_id DESC) AS history_price
    FROM till_lines
    WHERE contains(item, 'Btl') AND sold_at IS NOT NULL AND isfinite(price)
)
SELECT item,
       month_start,
       count(*) AS line_count,
       count(*) FILTER (price < history_price) AS lines_below,
       count(*) FILTER (price > history_price) AS lines_above,
       sum(price) AS charged_sum,
       sum(history_price) AS history_sum
FROM sales
GROUP BY item, month_start
