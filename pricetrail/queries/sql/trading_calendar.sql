-- Every day from the first trading day to the last, with its lines and items.
WITH calendar AS (
    SELECT generate_series(min(day_date), max(day_date), INTERVAL 1 DAY) AS days FROM till_lines
)
SELECT day_date,
       count(line_id) AS line_count,
       count(DISTINCT item) AS item_count,
       max(if(count(line_id) > 0, day_date, NULL)) OVER (ORDER BY day_date) AS last_open_day
FROM (SELECT unnest(days)::DATE AS day_date FROM calendar) LEFT JOIN till_lines USING (day_date)
GROUP BY day_date
