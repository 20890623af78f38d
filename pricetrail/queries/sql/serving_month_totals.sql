-- Totals per serving and trading month, with subtotals.
WITH labelled AS (
    SELECT *,
           CASE WHEN contains(item, 'Btl') THEN 'Btl'
                WHEN contains(item, 'Gls') THEN 'Gls'
                WHEN contains(item, 'Pint') THEN 'Pint'
                ELSE 'other' END AS kind,
           coalesce(strftime(day_date, '%Y-%m'), 'unknown') AS label
    FROM till_lines
)
SELECT coalesce(kind, 'all') AS serving,
       coalesce(label, 'all') AS trading_month,
       count(*) AS line_count,
       count(DISTINCT item) AS item_count,
       sum(price) FILTER (isfinite(price)) AS price_sum
FROM labelled
GROUP BY CUBE (kind, label)
