-- Lines by hour of sale and by days between trading day and date of sale.
SELECT (sold_at::DATE - day_date)::INT AS offset_days,
       hour(sold_at)::INT AS sale_hour,
       count(*) AS line_count,
       count(*) FILTER (
           sold_at::DATE NOT BETWEEN (SELECT min(day_date) FROM till_lines) AND (SELECT max(day_date) FROM till_lines)
       ) AS outside_calendar
FROM till_lines
WHERE sold_at IS NOT NULL AND day_date IS NOT NULL
GROUP BY offset_days, sale_hour
