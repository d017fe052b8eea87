SELECT KafkaPartition, KafkaOffset, md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS HubFlightHashKey, DepartureAirportCode,
       CASE WHEN EXISTS (SELECT 1 FROM airport a WHERE a.AirportCode = flight.DepartureAirportCode) THEN 'semi' ELSE 'anti' END AS side
FROM flight
