WITH r AS (SELECT md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS HubFlightHashKey, IngestTime AS LoadDateTime, 'Kafka' AS ResourceSource,
                  AirlineCode, FlightNumber, ScheduledDepartureTime, KafkaPartition, KafkaOffset FROM flight),
     stored AS (SELECT DISTINCT HubFlightHashKey FROM r WHERE LoadDateTime < TIMESTAMP '2024-07-01 00:00:00'),
     b AS (SELECT *, row_number() OVER (PARTITION BY HubFlightHashKey ORDER BY LoadDateTime, KafkaPartition, KafkaOffset) AS rn
           FROM r WHERE LoadDateTime >= TIMESTAMP '2024-07-01 00:00:00')
SELECT HubFlightHashKey, LoadDateTime, ResourceSource, AirlineCode, FlightNumber, ScheduledDepartureTime FROM b
WHERE rn = 1 AND HubFlightHashKey NOT IN (SELECT HubFlightHashKey FROM stored)
