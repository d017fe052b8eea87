SELECT 'BDE_HubAirport' AS table_name, count(*) AS row_count FROM airport
UNION ALL SELECT 'BDE_SatelliteAirport', count(*) FROM airport
UNION ALL SELECT 'BDE_HubFlight', count(*) FROM flight
UNION ALL SELECT 'BDE_SatelliteFlight', count(*) FROM flight
