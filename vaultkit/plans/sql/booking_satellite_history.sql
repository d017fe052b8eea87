WITH r AS (SELECT md5(coalesce(BookingRef, '')) AS k, BookedAt AS t, AirlineCode, FlightNumber, ScheduledDepartureTime, Channel, Passengers, FareAmount, Currency, CabinClass, concat_ws('||', CASE WHEN AirlineCode IS NULL THEN 'N' ELSE CAST(length(CAST(AirlineCode AS VARCHAR)) AS VARCHAR) || ':' || CAST(AirlineCode AS VARCHAR) END, CASE WHEN FlightNumber IS NULL THEN 'N' ELSE CAST(length(CAST(FlightNumber AS VARCHAR)) AS VARCHAR) || ':' || CAST(FlightNumber AS VARCHAR) END, CASE WHEN ScheduledDepartureTime IS NULL THEN 'N' ELSE CAST(length(CAST(ScheduledDepartureTime AS VARCHAR)) AS VARCHAR) || ':' || CAST(ScheduledDepartureTime AS VARCHAR) END, CASE WHEN Channel IS NULL THEN 'N' ELSE CAST(length(CAST(Channel AS VARCHAR)) AS VARCHAR) || ':' || CAST(Channel AS VARCHAR) END, CASE WHEN Passengers IS NULL THEN 'N' ELSE CAST(length(CAST(Passengers AS VARCHAR)) AS VARCHAR) || ':' || CAST(Passengers AS VARCHAR) END, CASE WHEN FareAmount IS NULL THEN 'N' ELSE CAST(length(CAST(FareAmount AS VARCHAR)) AS VARCHAR) || ':' || CAST(FareAmount AS VARCHAR) END, CASE WHEN Currency IS NULL THEN 'N' ELSE CAST(length(CAST(Currency AS VARCHAR)) AS VARCHAR) || ':' || CAST(Currency AS VARCHAR) END, CASE WHEN CabinClass IS NULL THEN 'N' ELSE CAST(length(CAST(CabinClass AS VARCHAR)) AS VARCHAR) || ':' || CAST(CabinClass AS VARCHAR) END) AS txt FROM booking),
     c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, t ORDER BY txt) AS rn FROM r) WHERE rn = 1),
     h AS (SELECT * FROM (SELECT *, lag(txt) OVER (PARTITION BY k ORDER BY t) AS prev FROM c) WHERE prev IS NULL OR prev <> txt)
SELECT k AS HubBookingHashKey, t AS LoadDateTime, 'FlightSearchDb.dbo.Booking' AS ResourceSource, AirlineCode, FlightNumber, ScheduledDepartureTime, Channel, Passengers, FareAmount, Currency, CabinClass FROM h
