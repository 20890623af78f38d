-- Each item's selling days, its longest pause and whether it is dormant.
WITH days AS (
    SELECT item, day_date, count(*) AS lines,
           day_date - lag(day_date, 1, day_date - 1) OVER (PARTITION BY item ORDER BY day_date NULLS LAST) - 1 AS pause
    FROM till_lines
    WHERE item IS NOT NULL
    GROUP BY item, day_date
)
SELECT item,
       sum(lines)::BIGINT AS line_count,
       count(day_date) AS selling_days,
       min(day_date) AS first_day,
       max(day_date) AS last_day,
       max(pause)::INT AS longest_pause,
       (SELECT max(day_date) FROM till_lines) - max(day_date) > 90 AS dormant
FROM days
GROUP BY item
