WITH a AS (SELECT AirportCode, md5(concat_ws('||', AirportCode)) AS ak FROM airport),
  l AS (SELECT AirlineCode, md5(concat_ws('||', AirlineCode)) AS lk FROM airline),
  f AS (SELECT AirlineCode, DepartureAirportCode, md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR),
    CAST(ScheduledDepartureTime AS VARCHAR))) AS fk FROM flight),
  t AS (
    SELECT unnest(['HubAirport', 'SatelliteAirport']) AS table_name, ak AS HashKey FROM a
    UNION ALL SELECT unnest(['HubAirline', 'SatelliteAirline']), lk FROM l
    UNION ALL SELECT unnest(['HubFlight', 'SatelliteFlight']), fk FROM f
    UNION ALL SELECT 'linkFlightAirportAirline', md5(concat_ws('||', fk, ak, lk)) FROM f
      JOIN a ON DepartureAirportCode = AirportCode JOIN l ON f.AirlineCode = l.AirlineCode
    UNION ALL SELECT CASE WHEN DepartureAirportCode IN (SELECT AirportCode FROM a WHERE AirportCode IS NOT NULL)
      THEN 'linkFlightKnownAirport' ELSE 'linkFlightUnknownAirport' END, md5(fk) FROM f)
SELECT table_name, HashKey, count(*) AS row_count FROM t GROUP BY ALL
