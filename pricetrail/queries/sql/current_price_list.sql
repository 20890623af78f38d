-- Each item's last price and its most frequent price over its last 90 days.
WITH steps AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY item ORDER BY sold_at, line_id) AS opens
    FROM till_lines
    WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price)
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY item ORDER BY sold_at, line_id))::BIGINT AS run_no FROM steps
), closing AS (
    SELECT item, min(price) AS price, min(sold_at) AS price_since, max(sold_at) AS last_sold_at
    FROM numbered
    GROUP BY item, run_no
    QUALIFY run_no = max(run_no) OVER (PARTITION BY item)
), usual AS (
    SELECT item, numbered.price AS usual_price
    FROM numbered JOIN closing USING (item)
    WHERE sold_at::DATE >= last_sold_at::DATE - 89
    GROUP BY item, numbered.price
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY count(*) DESC, numbered.price) = 1
)
SELECT closing.*, usual_price, price < usual_price AS below_usual FROM closing JOIN usual USING (item)
