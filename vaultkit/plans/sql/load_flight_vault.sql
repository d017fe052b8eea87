SELECT 'HubAirport' AS table_name, count(*) AS row_count FROM airport
UNION ALL SELECT 'SatelliteAirport', count(*) FROM airport
UNION ALL SELECT 'HubFlight', count(*) FROM flight
UNION ALL SELECT 'SatelliteFlight', count(*) FROM flight
UNION ALL SELECT 'linkFlightAirport', count(*) FROM flight f JOIN airport a ON f.DepartureAirportCode IS NOT DISTINCT FROM a.AirportCode
