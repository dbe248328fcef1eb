-- The station file with the columns the grid build uses.
SELECT report_id, nm_pol, murder, rape, gangrape, robbery, theft, assault_murders,
       sexual_harassment, lat, long AS lon
FROM station_reports
