SELECT (SELECT count(*) FROM fact_sales) AS n_lines, * FROM {kpi_summary}
