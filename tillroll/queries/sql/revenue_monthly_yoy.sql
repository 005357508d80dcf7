WITH months AS (
    SELECT year, month(date_id)::INT AS month_number, month_name, sum(ca_day) AS ca_month
    FROM {revenue_daily} GROUP BY ALL
)
SELECT this.*, earlier.ca_month AS ca_same_month_n1,
       (100 * (this.ca_month - earlier.ca_month) / nullif(earlier.ca_month, 0))::DECIMAL(31, 9)::DECIMAL(24, 2)
           AS pct_vs_n1
FROM months this ASOF LEFT JOIN months earlier ON this.month_number = earlier.month_number AND this.year > earlier.year
