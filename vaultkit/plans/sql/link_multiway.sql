WITH f AS (SELECT *, md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS HubFlightHashKey FROM flight),
     x AS (SELECT f.HubFlightHashKey, md5(coalesce(d.AirportCode, '')) AS HubDepartureAirportHashKey,
                  md5(coalesce(r.AirportCode, '')) AS HubArrivalAirportHashKey, md5(coalesce(l.AirlineCode, '')) AS HubAirlineHashKey,
                  f.KafkaPartition, f.KafkaOffset
           FROM f JOIN airport d ON f.DepartureAirportCode = d.AirportCode
                  JOIN airport r ON f.ArrivalAirportCode = r.AirportCode
                  JOIN airline l ON f.AirlineCode = l.AirlineCode)
SELECT md5(concat_ws('||', HubFlightHashKey, HubDepartureAirportHashKey, HubArrivalAirportHashKey, HubAirlineHashKey)) AS LinkFlightRouteHashKey,
       TIMESTAMP '2025-02-01 00:00:00' AS LoadDateTime, 'Kafka' AS ResourceSource, HubFlightHashKey, HubDepartureAirportHashKey,
       HubArrivalAirportHashKey, HubAirlineHashKey, KafkaPartition, KafkaOffset
FROM x
