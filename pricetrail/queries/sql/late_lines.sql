-- Lines sold more than 48 hours before a line that arrived ahead of them.
SELECT line_id,
       sold_at,
       max(sold_at) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_until,
       (epoch_us(seen_until) - epoch_us(sold_at)) // 3600000000 AS late_hours
FROM till_lines
WHERE sold_at IS NOT NULL
QUALIFY sold_at < seen_until - INTERVAL 48 HOURS
