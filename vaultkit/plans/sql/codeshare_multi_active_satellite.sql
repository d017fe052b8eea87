WITH m AS (SELECT md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS k, IngestTime, KafkaPartition, KafkaOffset,
                  list_sort(list_distinct(Codeshares)) AS s FROM flight WHERE Codeshares IS NOT NULL),
     w AS (SELECT *, lag(s) OVER (PARTITION BY k ORDER BY IngestTime, KafkaPartition, KafkaOffset) AS prev,
                  row_number() OVER (PARTITION BY k ORDER BY IngestTime, KafkaPartition, KafkaOffset) AS rn FROM m),
     kept AS (SELECT * FROM w WHERE rn = 1 OR prev IS DISTINCT FROM s)
SELECT k AS HubFlightHashKey, KafkaPartition, KafkaOffset,
       unnest(CASE WHEN len(s) = 0 THEN [NULL::VARCHAR] ELSE s END) AS Designator
FROM kept
