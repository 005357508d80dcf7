WITH quarters AS (
    SELECT *, sum(revenue) OVER (PARTITION BY country, year(quarter_start) ORDER BY quarter_start) AS revenue_ytd
    FROM (
        SELECT date_trunc('quarter', date_id)::DATE AS quarter_start, country, sum(revenue) AS revenue
        FROM {country_days} GROUP BY ALL
    )
)
SELECT *, lag(revenue, 4) OVER series AS revenue_prev_year, lag(revenue_ytd, 4) OVER series AS revenue_prev_ytd,
       (coalesce(revenue_ytd, 0) - revenue_prev_year) / nullif(revenue_prev_year, 0) AS growth_yoy,
       (coalesce(revenue_ytd, 0) - revenue_prev_ytd) / nullif(revenue_prev_ytd, 0) AS growth_aligned
FROM quarters WINDOW series AS (PARTITION BY country ORDER BY quarter_start)
