WITH m AS (SELECT md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS k, IngestTime, KafkaPartition, KafkaOffset, DepartureAirportCode FROM flight),
     w AS (SELECT *, lag(DepartureAirportCode) OVER (PARTITION BY k ORDER BY IngestTime, KafkaPartition, KafkaOffset) AS prev,
                  row_number() OVER (PARTITION BY k ORDER BY IngestTime, KafkaPartition, KafkaOffset) AS rn FROM m),
     s AS (SELECT * FROM w WHERE rn = 1 OR prev IS DISTINCT FROM DepartureAirportCode)
SELECT k AS HubFlightHashKey, KafkaPartition, KafkaOffset, DepartureAirportCode,
       md5(coalesce(DepartureAirportCode, '')) AS HubAirportHashKey, IngestTime AS StartTime,
       lead(IngestTime) OVER (PARTITION BY k ORDER BY IngestTime, KafkaPartition, KafkaOffset) AS EndTime
FROM s
