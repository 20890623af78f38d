-- Monthly statistics of the price that the stored reports give for each day.
WITH covered AS (
    SELECT item, row_id, price,
           unnest(generate_series(
               valid_from, least(valid_to, (SELECT max(valid_from) FROM past_reports)), INTERVAL 1 DAY
           ))::DATE AS on_day
    FROM past_reports
    WHERE item IS NOT NULL AND isfinite(price) AND valid_from <= valid_to
), days AS (
    SELECT item, on_day, arg_max(price, row_id) AS price FROM covered GROUP BY item, on_day
)
SELECT item,
       date_trunc('month', on_day)::DATE AS month_start,
       count(*)::INT AS priced_days,
       avg(price) AS mean_price,
       min(price) AS low_price,
       max(price) AS high_price
FROM days
GROUP BY ALL
