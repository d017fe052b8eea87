WITH m AS (SELECT md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS HubFlightHashKey, * FROM flight)
SELECT HubFlightHashKey, AirlineCode, FlightNumber, ScheduledDepartureTime, AirlineName, DepartureAirportCode,
       ArrivalAirportCode, ScheduleArrivalTime, FlightStatus, IngestTime AS LastLoadDateTime
FROM (SELECT *, row_number() OVER (PARTITION BY HubFlightHashKey ORDER BY IngestTime DESC, KafkaPartition DESC, KafkaOffset DESC) AS rn FROM m)
WHERE rn = 1
