WITH m AS (SELECT md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS k, IngestTime, KafkaPartition, KafkaOffset, AirlineName, DepartureAirportCode, ArrivalAirportCode, ScheduleArrivalTime, FlightStatus, concat_ws('||', CASE WHEN AirlineName IS NULL THEN 'N' ELSE CAST(length(CAST(AirlineName AS VARCHAR)) AS VARCHAR) || ':' || CAST(AirlineName AS VARCHAR) END, CASE WHEN DepartureAirportCode IS NULL THEN 'N' ELSE CAST(length(CAST(DepartureAirportCode AS VARCHAR)) AS VARCHAR) || ':' || CAST(DepartureAirportCode AS VARCHAR) END, CASE WHEN ArrivalAirportCode IS NULL THEN 'N' ELSE CAST(length(CAST(ArrivalAirportCode AS VARCHAR)) AS VARCHAR) || ':' || CAST(ArrivalAirportCode AS VARCHAR) END, CASE WHEN ScheduleArrivalTime IS NULL THEN 'N' ELSE CAST(length(CAST(ScheduleArrivalTime AS VARCHAR)) AS VARCHAR) || ':' || CAST(ScheduleArrivalTime AS VARCHAR) END, CASE WHEN FlightStatus IS NULL THEN 'N' ELSE CAST(length(CAST(FlightStatus AS VARCHAR)) AS VARCHAR) || ':' || CAST(FlightStatus AS VARCHAR) END) AS txt FROM flight),
     w AS (SELECT *, lag(txt) OVER (PARTITION BY k ORDER BY IngestTime, KafkaPartition, KafkaOffset) AS prev FROM m)
SELECT k AS HubFlightHashKey, KafkaPartition, KafkaOffset, AirlineName, DepartureAirportCode, ArrivalAirportCode, ScheduleArrivalTime, FlightStatus
FROM w WHERE prev IS NULL OR prev <> txt
