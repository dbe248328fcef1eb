-- Marker data per grid row.
SELECT round(lat_grid, 4) AS lat, round(lon_grid, 4) AS lon, COALESCE(nm_pol, 'Unknown') AS name,
       upper(risk_type) AS tier_label, risk_score, printf('%.2f', risk_score) AS score_text,
       100.0 * risk_score AS risk_pct, total_crimes, top_crime_type,
       CASE WHEN risk_score > 0.66 THEN 'red' WHEN risk_score > 0.33 THEN 'orange' ELSE 'green' END AS score_colour,
       CASE WHEN risk_type = 'high' THEN 'red' WHEN risk_type = 'medium' THEN 'orange' ELSE 'green' END AS tier_colour
FROM published_grid
