SELECT this.date_id,
       (coalesce(this.revenue_mtd, 0) - revenue_prev_month) / nullif(revenue_prev_month, 0) AS growth_mom,
       (coalesce(this.revenue_mtd, 0) - earlier.revenue_mtd) / nullif(earlier.revenue_mtd, 0) AS growth_mom_aligned
FROM {revenue_mtd} this JOIN {revenue_prev_month} USING (date_id)
LEFT JOIN {revenue_mtd} earlier ON earlier.date_id = this.date_id - INTERVAL 1 MONTH
