-- Each month's change in takings, split into the effects of price, volume, range and off-menu charging.
WITH prices AS (
    SELECT item, date_trunc('month', day_date)::DATE AS month_start, price, count(*) AS lines
    FROM till_lines
    WHERE item IS NOT NULL AND day_date IS NOT NULL AND isfinite(price)
    GROUP BY ALL
), sold AS (
    SELECT item, month_start, sum(lines) AS n, first(price ORDER BY lines DESC, price) AS u, sum(price * lines) AS paid
    FROM prices
    GROUP BY item, month_start
), earlier AS (
    SELECT item, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, n AS old_n, u AS old_u, paid AS old_paid
    FROM sold
), months AS (
    SELECT unnest(generate_series(min(month_start) + INTERVAL 1 MONTH, max(month_start), INTERVAL 1 MONTH))::DATE
           AS month_start
    FROM sold
)
SELECT month_start,
       coalesce(sum(paid), 0) - coalesce(sum(old_paid), 0) AS takings_change,
       coalesce(sum((u - old_u) * n), 0) AS price_effect,
       coalesce(sum((n - old_n) * old_u), 0) AS volume_effect,
       coalesce(sum(n * u) FILTER (old_n IS NULL), 0) - coalesce(sum(old_n * old_u) FILTER (n IS NULL), 0)
           AS range_effect,
       coalesce(sum(paid - n * u), 0) - coalesce(sum(old_paid - old_n * old_u), 0) AS off_menu_effect
FROM months LEFT JOIN (FROM sold FULL JOIN earlier USING (item, month_start)) USING (month_start)
GROUP BY month_start
