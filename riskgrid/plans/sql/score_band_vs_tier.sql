-- Stored tiers against score colour bands.
WITH b AS (
  SELECT risk_type, CASE WHEN risk_score > 0.66 THEN 'red' WHEN risk_score > 0.33 THEN 'orange' ELSE 'green' END AS score_colour
  FROM published_grid
)
SELECT risk_type, score_colour, COUNT(*)::BIGINT AS rows,
       COALESCE((risk_type = 'high' AND score_colour = 'red') OR (risk_type = 'medium' AND score_colour = 'orange')
                OR (risk_type = 'low' AND score_colour = 'green'), false) AS agrees
FROM b GROUP BY risk_type, score_colour
