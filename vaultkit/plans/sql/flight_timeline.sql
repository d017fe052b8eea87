WITH message AS (
  SELECT *, last_value(CASE WHEN Codeshares IS NOT NULL THEN list_sort(list_distinct(Codeshares)) END IGNORE NULLS) OVER w AS Designators
  FROM flight WINDOW w AS (PARTITION BY AirlineCode, FlightNumber, ScheduledDepartureTime
                           ORDER BY IngestTime, KafkaPartition, KafkaOffset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
moment AS (
  SELECT * FROM message QUALIFY row_number() OVER (PARTITION BY AirlineCode, FlightNumber, ScheduledDepartureTime, IngestTime
                                                   ORDER BY KafkaPartition DESC, KafkaOffset DESC) = 1),
change AS (
  SELECT *, row(FlightStatus, DepartureAirportCode, Designators) AS state FROM moment
  WINDOW w AS (PARTITION BY AirlineCode, FlightNumber, ScheduledDepartureTime ORDER BY IngestTime)
  QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w)
SELECT AirlineCode, FlightNumber, ScheduledDepartureTime, IngestTime AS StartTime,
       lead(IngestTime) OVER (PARTITION BY AirlineCode, FlightNumber, ScheduledDepartureTime ORDER BY IngestTime) AS EndTime,
       FlightStatus, DepartureAirportCode, Designators
FROM change
