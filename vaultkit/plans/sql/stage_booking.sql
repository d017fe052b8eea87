SELECT *, md5(coalesce(BookingRef, '')) AS HubBookingHashKey, TIMESTAMP '2025-02-01 00:00:00' AS LoadDateTime,
       'FlightSearchDb.dbo.Booking' AS ResourceSource
FROM booking
