-- Each bottle's opening, closing, lowest and highest price per date.
SELECT item,
       sold_at::DATE AS sale_date,
       first(price ORDER BY sold_at, line_id) AS open_price,
       last(price ORDER BY sold_at, line_id) AS close_price,
       min(price) AS low_price,
       max(price) AS high_price,
       count(*) AS line_count
FROM till_lines
WHERE contains(item, 'Btl') AND sold_at IS NOT NULL AND isfinite(price)
GROUP BY ALL
