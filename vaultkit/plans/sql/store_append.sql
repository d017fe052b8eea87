WITH s AS (SELECT md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS HubFlightHashKey, TIMESTAMP '2025-02-01 00:00:00' AS LoadDateTime, 'Kafka' AS ResourceSource,
                  AirlineCode, FlightNumber, ScheduledDepartureTime, KafkaPartition, KafkaOffset, IngestTime FROM flight)
SELECT * EXCLUDE (IngestTime) FROM s WHERE IngestTime < TIMESTAMP '2024-01-01 00:00:00'
UNION ALL
SELECT * EXCLUDE (IngestTime) FROM s
