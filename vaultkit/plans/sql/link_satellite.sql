SELECT md5(concat_ws('||', md5(coalesce(BookingRef, '')), md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))))) AS LinkBookingFlightHashKey,
       TIMESTAMP '2025-02-01 00:00:00' AS LoadDateTime, 'FlightSearchDb.dbo.Booking' AS ResourceSource,
       Passengers, FareAmount, Currency, CabinClass, Channel
FROM booking
