SELECT customer_id, recency_days, 1 + len([edge FOR edge IN edges IF round(edge, 6) < recency_days])::INT AS bin
FROM (SELECT *, quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) OVER () AS edges FROM {rfm_metrics})
