-- Grid cell of every located station report; halves round to even.
SELECT report_id,
       ROUND_EVEN(lat / 0.02::DOUBLE, 0)::BIGINT AS lat_index,
       ROUND_EVEN(long / 0.02::DOUBLE, 0)::BIGINT AS lon_index,
       ROUND_EVEN(lat / 0.02::DOUBLE, 0)::BIGINT::DOUBLE * 0.02::DOUBLE AS lat_grid,
       ROUND_EVEN(long / 0.02::DOUBLE, 0)::BIGINT::DOUBLE * 0.02::DOUBLE AS lon_grid
FROM station_reports
WHERE lat IS NOT NULL AND long IS NOT NULL
