-- Confirmed monthly menu prices with the latest month's most frequent house-table price below the menu price.
WITH sales AS (
    SELECT *, date_trunc('month', sold_at)::DATE AS month_start
    FROM till_lines
    WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price) AND price > 0
      AND (table_no IN (100, 200) OR payment = 'Credit') IS NOT TRUE
), monthly AS (
    SELECT *, row_number() OVER (PARTITION BY item ORDER BY month_start) AS month_no
    FROM (
        SELECT item, month_start, price, count(*) AS votes
        FROM sales
        GROUP BY item, month_start, price
        QUALIFY row_number() OVER (PARTITION BY item, month_start ORDER BY count(*) DESC, price) = 1
    )
), votes AS (
    SELECT own.item, own.month_start, own.price, near.votes,
           (near.price >= 5 * own.price)::INT - (own.price >= 5 * near.price)::INT AS magnitude
    FROM monthly own JOIN monthly near ON own.item = near.item AND abs(own.month_no - near.month_no) <= 2
), judged AS (
    SELECT item, month_start,
           greatest(sum(votes) FILTER (magnitude < 0), sum(votes) FILTER (magnitude > 0), 1) AS rival_votes,
           if(sum(votes) FILTER (magnitude = 0) > rival_votes, price, NULL) AS standing
    FROM votes
    GROUP BY item, month_start, price
), usual AS (
    SELECT item, month_start,
           coalesce(
               last_value(standing IGNORE NULLS) OVER (PARTITION BY item ORDER BY month_start),
               last_value(standing IGNORE NULLS) OVER (PARTITION BY item ORDER BY month_start DESC)
           ) AS usual_price
    FROM judged
    QUALIFY usual_price IS NOT NULL
), costs AS (
    SELECT item, month_start AS cost_month, price AS unit_cost
    FROM (SELECT *, date_trunc('month', sold_at)::DATE AS month_start FROM till_lines)
    JOIN usual USING (item, month_start)
    WHERE table_no IN (100, 200) AND isfinite(price) AND price > 0 AND price < usual_price
    GROUP BY item, month_start, price
    QUALIFY row_number() OVER (PARTITION BY item, month_start ORDER BY count(*) DESC, price) = 1
)
SELECT usual.item, month_start, usual_price AS menu_price, unit_cost, cost_month, 1 - unit_cost / usual_price AS margin
FROM usual ASOF LEFT JOIN costs ON costs.item = usual.item AND cost_month <= month_start
