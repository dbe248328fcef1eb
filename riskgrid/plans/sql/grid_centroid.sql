-- Unweighted mean position of the grid rows.
SELECT AVG(lat_grid) AS center_lat, AVG(lon_grid) AS center_lon FROM published_grid
