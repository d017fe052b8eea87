WITH f AS (SELECT md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS fk, DepartureAirportCode FROM flight),
     a AS (SELECT md5(coalesce(AirportCode, '')) AS ak, AirportCode FROM airport)
SELECT 'BDE_HubAirport' AS table_name, count(DISTINCT ak) AS row_count FROM a
UNION ALL SELECT 'BDE_SatelliteAirport', count(DISTINCT ak) FROM a
UNION ALL SELECT 'BDE_HubFlight', count(DISTINCT fk) FROM f
UNION ALL SELECT 'BDE_SatelliteFlight', count(DISTINCT fk) FROM f
UNION ALL SELECT 'BDE_linkFlightAirport', count(DISTINCT md5(concat_ws('||', fk, ak)))
          FROM f JOIN a ON f.DepartureAirportCode IS NOT DISTINCT FROM a.AirportCode
