-- Trading days ranked by the number of items that sold below half of their usual price.
WITH sales AS (
    SELECT *, date_trunc('month', sold_at)::DATE AS month_start
    FROM till_lines
    WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price)
), usual AS (
    SELECT item, month_start, price AS usual_price
    FROM sales
    GROUP BY item, month_start, price
    QUALIFY row_number() OVER (PARTITION BY item, month_start ORDER BY count(*) DESC, price) = 1
), item_days AS (
    SELECT day_date, item, count(*) AS lines, count(*) FILTER (usual_price > 0 AND price < usual_price / 2) AS dips
    FROM sales JOIN usual USING (item, month_start)
    WHERE day_date IS NOT NULL
    GROUP BY day_date, item
)
SELECT day_date,
       (row_number() OVER (ORDER BY count(*) FILTER (dips > 0) DESC, day_date))::INT AS rank_no,
       sum(lines)::BIGINT AS line_count,
       sum(dips)::BIGINT AS dip_lines,
       count(*) FILTER (dips > 0) AS dip_items,
       first(item ORDER BY dips DESC, item) AS top_item
FROM item_days
GROUP BY day_date
HAVING sum(dips) > 0
