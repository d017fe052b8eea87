WITH f AS (SELECT *, md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS HubFlightHashKey, TIMESTAMP '2025-02-01 00:00:00' AS LoadDateTime, 'Kafka' AS ResourceSource FROM flight),
     a AS (SELECT *, md5(coalesce(AirportCode, '')) AS HubAirportHashKey, TIMESTAMP '2025-02-01 00:00:00' AS LoadDateTime,
                  'FlightSearchDb.dbo.Airport' AS ResourceSource FROM airport)
SELECT md5(concat_ws('||', f.HubFlightHashKey, a.HubAirportHashKey)) AS LinkFlightAirportHashKey,
       coalesce(f.LoadDateTime, a.LoadDateTime) AS LoadDateTime,
       coalesce(f.ResourceSource, a.ResourceSource) AS ResourceSource,
       f.HubFlightHashKey, a.HubAirportHashKey, f.AirlineCode, f.FlightNumber, f.ScheduledDepartureTime, a.AirportCode
FROM f  JOIN a ON f.DepartureAirportCode = a.AirportCode
