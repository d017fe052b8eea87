SELECT 'BDE_HubAirport' AS table_name, 2 * count(*) AS row_count FROM airport
UNION ALL SELECT 'BDE_SatelliteAirport', 2 * count(*) FROM airport
UNION ALL SELECT 'BDE_HubFlight', 2 * count(*) FROM flight
UNION ALL SELECT 'BDE_SatelliteFlight', 2 * count(*) FROM flight
UNION ALL SELECT 'BDE_linkFlightAirport', 2 * count(*) FROM flight f JOIN airport a ON f.DepartureAirportCode IS NOT DISTINCT FROM a.AirportCode
