WITH m AS (SELECT md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS k, IngestTime, KafkaPartition, KafkaOffset, concat_ws('||', CASE WHEN AirlineName IS NULL THEN 'N' ELSE CAST(length(CAST(AirlineName AS VARCHAR)) AS VARCHAR) || ':' || CAST(AirlineName AS VARCHAR) END, CASE WHEN DepartureAirportCode IS NULL THEN 'N' ELSE CAST(length(CAST(DepartureAirportCode AS VARCHAR)) AS VARCHAR) || ':' || CAST(DepartureAirportCode AS VARCHAR) END, CASE WHEN ArrivalAirportCode IS NULL THEN 'N' ELSE CAST(length(CAST(ArrivalAirportCode AS VARCHAR)) AS VARCHAR) || ':' || CAST(ArrivalAirportCode AS VARCHAR) END, CASE WHEN ScheduleArrivalTime IS NULL THEN 'N' ELSE CAST(length(CAST(ScheduleArrivalTime AS VARCHAR)) AS VARCHAR) || ':' || CAST(ScheduleArrivalTime AS VARCHAR) END, CASE WHEN FlightStatus IS NULL THEN 'N' ELSE CAST(length(CAST(FlightStatus AS VARCHAR)) AS VARCHAR) || ':' || CAST(FlightStatus AS VARCHAR) END) AS txt FROM flight),
     w AS (SELECT *, lag(txt) OVER (PARTITION BY k ORDER BY IngestTime, KafkaPartition, KafkaOffset) AS prev FROM m),
     h AS (SELECT k, IngestTime, KafkaPartition, KafkaOffset FROM w WHERE prev IS NULL OR prev <> txt),
     span AS (SELECT k, date_trunc('hour', min(IngestTime)) AS first_hour, date_trunc('hour', max(IngestTime)) AS last_hour FROM m GROUP BY k),
     hours AS (SELECT k, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hr FROM span),
     j AS (SELECT hours.k, hours.hr, h.IngestTime, h.KafkaPartition, h.KafkaOffset,
                  row_number() OVER (PARTITION BY hours.k, hours.hr ORDER BY h.IngestTime DESC, h.KafkaPartition DESC, h.KafkaOffset DESC) AS rn
           FROM hours JOIN h ON h.k = hours.k AND h.IngestTime < hours.hr + INTERVAL 1 HOUR)
SELECT k AS HubFlightHashKey, hr AS SnapshotHour, IngestTime AS SatLoadDateTime, KafkaPartition, KafkaOffset
FROM j WHERE rn = 1
