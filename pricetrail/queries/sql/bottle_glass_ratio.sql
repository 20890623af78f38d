-- Each drink's most frequent bottle price over its most frequent glass price, per month.
WITH sales AS (
    SELECT *, date_trunc('month', sold_at)::DATE AS month_start
    FROM till_lines
    WHERE item IS NOT NULL AND sold_at IS NOT NULL AND isfinite(price) AND price > 0
      AND (table_no IN (100, 200) OR payment = 'Credit') IS NOT TRUE
), servings AS (
    SELECT if(contains(item, 'Btl'), 'Btl', 'Gls') AS tag, rtrim(split_part(item, tag, 1), ' .-/') AS drink,
           month_start, price
    FROM sales
    WHERE contains(item, 'Btl') <> contains(item, 'Gls')
), usual AS (
    SELECT * FROM servings
    WHERE drink <> ''
    GROUP BY tag, drink, month_start, price
    QUALIFY row_number() OVER (PARTITION BY tag, drink, month_start ORDER BY count(*) DESC, price) = 1
)
SELECT drink,
       month_start,
       bottle.price AS bottle_price,
       glass.price AS glass_price,
       bottle.price / glass.price AS glasses_per_bottle
FROM usual AS bottle JOIN usual AS glass USING (drink, month_start)
WHERE bottle.tag = 'Btl' AND glass.tag = 'Gls'
