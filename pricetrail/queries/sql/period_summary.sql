-- The extent of the master table and its missing values.
SELECT count(*) AS line_count,
       min(sold_at)::DATE AS origin_date,
       min(day_date) AS first_day,
       max(day_date) AS last_day,
       count(DISTINCT item) AS item_count,
       count(DISTINCT item) FILTER (contains(item, 'Btl')) AS tagged_items,
       count(*) - count(sold_at) AS no_time,
       count(*) - count(day_date) AS no_day,
       count(*) - count(item) AS no_item,
       count(*) - count(if(isnan(price), NULL, price)) AS no_price
FROM till_lines
