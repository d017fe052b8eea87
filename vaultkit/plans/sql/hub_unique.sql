WITH r AS (SELECT md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS HubFlightHashKey, IngestTime AS LoadDateTime, 'Kafka' AS ResourceSource,
                  AirlineCode, FlightNumber, ScheduledDepartureTime, KafkaPartition, KafkaOffset FROM flight)
SELECT HubFlightHashKey, LoadDateTime, ResourceSource, AirlineCode, FlightNumber, ScheduledDepartureTime
FROM (SELECT *, row_number() OVER (PARTITION BY HubFlightHashKey
                                   ORDER BY LoadDateTime, ResourceSource, KafkaPartition, KafkaOffset) AS rn FROM r)
WHERE rn = 1
