-- Distinct top categories against the seven categories.
SELECT COUNT(DISTINCT top_crime_type)::BIGINT AS distinct_top_types, 7 AS n_categories,
       COUNT(DISTINCT top_crime_type) < 5 AS low_diversity
FROM published_grid
