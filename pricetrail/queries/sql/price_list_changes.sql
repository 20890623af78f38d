-- Each bottle's last published price against its last regular sale.
WITH published AS (
    SELECT item, arg_max(price, row_id) AS old_price
    FROM past_reports
    WHERE item IS NOT NULL AND item_type = 'Btl' AND isfinite(price)
    GROUP BY item
), charged AS (
    SELECT item, last(price ORDER BY sold_at, line_id) AS new_price
    FROM till_lines
    WHERE contains(item, 'Btl') AND sold_at IS NOT NULL AND isfinite(price)
      AND (table_no IN (100, 200) OR payment = 'Credit') IS NOT TRUE
    GROUP BY item
)
SELECT item,
       old_price,
       new_price,
       CASE WHEN old_price IS NULL THEN 'new'
            WHEN new_price IS NULL THEN 'dropped'
            WHEN new_price > old_price THEN 'raised'
            WHEN new_price < old_price THEN 'cut'
            ELSE 'same' END AS outcome
FROM published FULL JOIN charged USING (item)
