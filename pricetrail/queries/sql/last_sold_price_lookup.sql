-- The last regular sale on or before each request's day.
WITH closings AS (
    SELECT item, sold_at::DATE AS sale_date, line_id, price
    FROM till_lines
    WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price)
      AND (table_no IN (100, 200) OR payment = 'Credit') IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY item, sale_date ORDER BY sold_at DESC, line_id DESC) = 1
)
SELECT request_id, line_id, price, (on_day - sale_date)::INT AS age_days
FROM price_requests AS asked
LEFT JOIN closings ON closings.item = asked.item AND sale_date <= on_day
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sale_date DESC) = 1
