SELECT 'BDE_linkFlightAirport' AS table_name, count(*) AS row_count FROM flight f JOIN airport a ON f.DepartureAirportCode IS NOT DISTINCT FROM a.AirportCode
