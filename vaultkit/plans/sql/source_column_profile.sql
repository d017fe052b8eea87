SELECT 'airport' AS table_name, unnest(['AirportCode', 'AiportName', 'IANATimeZone', 'LocationId', 'City', 'State', 'PostalCode', 'CountryCode']) AS column_name, count(*) AS row_count,
  unnest([count(*) - count(AirportCode), count(*) - count(AiportName), count(*) - count(IANATimeZone), count(*) - count(LocationId), count(*) - count(City), count(*) - count(State), count(*) - count(PostalCode), count(*) - count(CountryCode)]) AS null_count,
  unnest([count(DISTINCT AirportCode), count(DISTINCT AiportName), count(DISTINCT IANATimeZone), count(DISTINCT LocationId), count(DISTINCT City), count(DISTINCT State), count(DISTINCT PostalCode), count(DISTINCT CountryCode)]) AS distinct_count FROM airport
UNION ALL
SELECT 'partner_airport' AS table_name, unnest(['AirportCode', 'AiportName', 'City', 'CountryCode', 'Location', 'Aliases', 'UpdatedAt']) AS column_name, count(*) AS row_count,
  unnest([count(*) - count(AirportCode), count(*) - count(AiportName), count(*) - count(City), count(*) - count(CountryCode), count(*) - count(Location), count(*) - count(Aliases), count(*) - count(UpdatedAt)]) AS null_count,
  unnest([count(DISTINCT AirportCode), count(DISTINCT AiportName), count(DISTINCT City), count(DISTINCT CountryCode), count(DISTINCT Location), count(DISTINCT Aliases), count(DISTINCT UpdatedAt)]) AS distinct_count FROM partner_airport
UNION ALL
SELECT 'airline' AS table_name, unnest(['AirlineCode', 'AirlineName', 'CountryCode', 'Alliance', 'IsActive']) AS column_name, count(*) AS row_count,
  unnest([count(*) - count(AirlineCode), count(*) - count(AirlineName), count(*) - count(CountryCode), count(*) - count(Alliance), count(*) - count(IsActive)]) AS null_count,
  unnest([count(DISTINCT AirlineCode), count(DISTINCT AirlineName), count(DISTINCT CountryCode), count(DISTINCT Alliance), count(DISTINCT IsActive)]) AS distinct_count FROM airline
UNION ALL
SELECT 'flight' AS table_name, unnest(['FlightId', 'AirlineCode', 'FlightNumber', 'AirlineName', 'DepartureAirportCode', 'ArrivalAirportCode', 'ScheduledDepartureTime', 'ScheduleArrivalTime', 'FlightStatus', 'ActualDepartureText', 'PayloadBytes', 'EventTime', 'IngestTime', 'KafkaPartition', 'KafkaOffset', 'Aircraft', 'Codeshares', 'Remarks']) AS column_name, count(*) AS row_count,
  unnest([count(*) - count(FlightId), count(*) - count(AirlineCode), count(*) - count(FlightNumber), count(*) - count(AirlineName), count(*) - count(DepartureAirportCode), count(*) - count(ArrivalAirportCode), count(*) - count(ScheduledDepartureTime), count(*) - count(ScheduleArrivalTime), count(*) - count(FlightStatus), count(*) - count(ActualDepartureText), count(*) - count(PayloadBytes), count(*) - count(EventTime), count(*) - count(IngestTime), count(*) - count(KafkaPartition), count(*) - count(KafkaOffset), count(*) - count(Aircraft), count(*) - count(Codeshares), count(*) - count(Remarks)]) AS null_count,
  unnest([count(DISTINCT FlightId), count(DISTINCT AirlineCode), count(DISTINCT FlightNumber), count(DISTINCT AirlineName), count(DISTINCT DepartureAirportCode), count(DISTINCT ArrivalAirportCode), count(DISTINCT ScheduledDepartureTime), count(DISTINCT ScheduleArrivalTime), count(DISTINCT FlightStatus), count(DISTINCT ActualDepartureText), count(DISTINCT PayloadBytes), count(DISTINCT EventTime), count(DISTINCT IngestTime), count(DISTINCT KafkaPartition), count(DISTINCT KafkaOffset), count(DISTINCT Aircraft), count(DISTINCT Codeshares), count(DISTINCT Remarks)]) AS distinct_count FROM flight
UNION ALL
SELECT 'airport_revision' AS table_name, unnest(['AirportCode', 'AiportName', 'IANATimeZone', 'LocationId', 'City', 'State', 'PostalCode', 'CountryCode', 'ExtractedAt', 'BatchId']) AS column_name, count(*) AS row_count,
  unnest([count(*) - count(AirportCode), count(*) - count(AiportName), count(*) - count(IANATimeZone), count(*) - count(LocationId), count(*) - count(City), count(*) - count(State), count(*) - count(PostalCode), count(*) - count(CountryCode), count(*) - count(ExtractedAt), count(*) - count(BatchId)]) AS null_count,
  unnest([count(DISTINCT AirportCode), count(DISTINCT AiportName), count(DISTINCT IANATimeZone), count(DISTINCT LocationId), count(DISTINCT City), count(DISTINCT State), count(DISTINCT PostalCode), count(DISTINCT CountryCode), count(DISTINCT ExtractedAt), count(DISTINCT BatchId)]) AS distinct_count FROM airport_revision
UNION ALL
SELECT 'booking' AS table_name, unnest(['BookingId', 'BookingRef', 'AirlineCode', 'FlightNumber', 'ScheduledDepartureTime', 'BookedAt', 'Channel', 'Passengers', 'FareAmount', 'Currency', 'CabinClass']) AS column_name, count(*) AS row_count,
  unnest([count(*) - count(BookingId), count(*) - count(BookingRef), count(*) - count(AirlineCode), count(*) - count(FlightNumber), count(*) - count(ScheduledDepartureTime), count(*) - count(BookedAt), count(*) - count(Channel), count(*) - count(Passengers), count(*) - count(FareAmount), count(*) - count(Currency), count(*) - count(CabinClass)]) AS null_count,
  unnest([count(DISTINCT BookingId), count(DISTINCT BookingRef), count(DISTINCT AirlineCode), count(DISTINCT FlightNumber), count(DISTINCT ScheduledDepartureTime), count(DISTINCT BookedAt), count(DISTINCT Channel), count(DISTINCT Passengers), count(DISTINCT FareAmount), count(DISTINCT Currency), count(DISTINCT CabinClass)]) AS distinct_count FROM booking
