SELECT *, sum(revenue) OVER (PARTITION BY country, date_trunc('month', date_id) ORDER BY date_id) AS revenue_mtd,
       sum(revenue) OVER (PARTITION BY country, year(date_id) ORDER BY date_id) AS revenue_ytd,
       sum(revenue) OVER (PARTITION BY country ORDER BY year(date_id) * 12 + month(date_id)
                          RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS revenue_prev_month,
       lag(revenue, date_id - (date_id - INTERVAL 1 YEAR)::DATE) OVER (PARTITION BY country ORDER BY date_id)
           AS revenue_prev_year,
       (coalesce(revenue_mtd, 0) - revenue_prev_month) / nullif(revenue_prev_month, 0) AS growth_mom
FROM {country_days}
