-- A monthly index chained from the geometric mean price ratio of matched items.
WITH sales AS (
    SELECT *, date_trunc('month', sold_at)::DATE AS month_start
    FROM till_lines
    WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price) AND price > 0
      AND (table_no IN (100, 200) OR payment = 'Credit') IS NOT TRUE
), usual AS (
    SELECT item, month_start, price AS usual_price
    FROM sales
    GROUP BY item, month_start, price
    QUALIFY row_number() OVER (PARTITION BY item, month_start ORDER BY count(*) DESC, price) = 1
), ratios AS (
    SELECT usual.month_start, usual.usual_price / earlier.usual_price AS ratio
    FROM usual
    JOIN usual AS earlier ON earlier.item = usual.item AND earlier.month_start = usual.month_start - INTERVAL 1 MONTH
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM usual
), links AS (
    SELECT month_start, count(ratio) AS matched_items, coalesce(geomean(ratio), 1) AS link_ratio
    FROM months LEFT JOIN ratios USING (month_start)
    GROUP BY month_start
)
SELECT *, 100 * product(link_ratio) OVER (ORDER BY month_start) AS price_index FROM links
