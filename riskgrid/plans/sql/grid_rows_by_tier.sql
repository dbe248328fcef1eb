-- Every published row tiered high.
SELECT * FROM published_grid WHERE risk_type = 'high'
