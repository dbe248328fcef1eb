-- Sine and cosine of every patrol point's requested hour.
SELECT point_id, sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos FROM patrol_points
