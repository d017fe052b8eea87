WITH revision AS (
  SELECT AirportCode, ExtractedAt, AiportName, City, CountryCode FROM airport_revision
  QUALIFY row_number() OVER (PARTITION BY AirportCode, ExtractedAt ORDER BY list_aggregate(list_transform(
    [AiportName, IANATimeZone, LocationId::VARCHAR, City, State, PostalCode, CountryCode],
    lambda v: coalesce(length(v) || ':' || v, 'N')), 'string_agg', '||') COLLATE "C") = 1),
last_message AS (
  SELECT AirlineCode, FlightNumber, ScheduledDepartureTime, DepartureAirportCode FROM flight
  QUALIFY row_number() OVER (PARTITION BY AirlineCode, FlightNumber, ScheduledDepartureTime
                             ORDER BY IngestTime DESC, KafkaPartition DESC, KafkaOffset DESC) = 1),
fact AS (
  SELECT DISTINCT BookingId, BookedAt, Passengers, FareAmount, Currency, DepartureAirportCode
  FROM booking LEFT JOIN last_message USING (AirlineCode, FlightNumber, ScheduledDepartureTime))
SELECT f.*, AiportName, City, CountryCode
FROM fact f ASOF LEFT JOIN revision r ON f.DepartureAirportCode = r.AirportCode AND f.BookedAt >= r.ExtractedAt
