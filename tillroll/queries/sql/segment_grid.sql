-- The segment of every combination of scores, as the regions that are left once the first matching rule has won.
SELECT r::INT AS r_score, f::INT AS f_score, m::INT AS m_score,
       CASE WHEN r >= 4 THEN CASE WHEN f >= 4 THEN 'Champions' WHEN f = 3 THEN 'Loyal Customers'
                                  ELSE 'Recent Customers' END
            WHEN r = 3 THEN CASE WHEN f >= 3 THEN 'Loyal Customers' WHEN m >= 3 THEN 'Potential Loyalist'
                                 ELSE 'Needs Attention' END
            WHEN f >= 4 THEN 'At Risk'
            WHEN f = 3 THEN if(r = 1, 'Cant Lose Them', 'Needs Attention')
            ELSE if(m <= 2, 'Hibernating', 'Needs Attention') END AS rfm_segment
FROM range(1, 6) recency(r), range(1, 6) frequency(f), range(1, 6) monetary(m)
