WITH f AS (
  SELECT AirlineCode, strftime(ScheduledDepartureTime, '%Y-%m') AS DepartureMonth,
    arg_max_null(FlightStatus, (IngestTime, KafkaPartition, KafkaOffset)) IS NOT DISTINCT FROM 'CANCELLED' AS cancelled,
    date_diff('microsecond', arg_min(ScheduleArrivalTime, (IngestTime, KafkaPartition, KafkaOffset)),
      arg_max(ScheduleArrivalTime, (IngestTime, KafkaPartition, KafkaOffset))) / 60e6 AS delay
  FROM flight GROUP BY AirlineCode, FlightNumber, ScheduledDepartureTime)
SELECT AirlineCode, DepartureMonth, count(*) AS flight_count, count(*) FILTER (cancelled) AS cancelled_count,
  avg(delay) FILTER (NOT cancelled) AS mean_delay_minutes
FROM f GROUP BY ALL
