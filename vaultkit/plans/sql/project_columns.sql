SELECT md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS HubFlightHashKey, TIMESTAMP '2025-02-01 00:00:00' AS LoadDateTime, 'Kafka' AS ResourceSource,
       FlightId, AirlineName, DepartureAirportCode, ArrivalAirportCode, ScheduledDepartureTime, ScheduleArrivalTime
FROM flight
