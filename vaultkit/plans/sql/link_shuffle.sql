WITH b AS (SELECT *, md5(coalesce(BookingRef, '')) AS HubBookingHashKey, TIMESTAMP '2025-02-01 00:00:00' AS LoadDateTime,
                  'FlightSearchDb.dbo.Booking' AS ResourceSource FROM booking),
     f AS (SELECT *, md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS HubFlightHashKey FROM flight)
SELECT md5(concat_ws('||', b.HubBookingHashKey, f.HubFlightHashKey)) AS LinkBookingFlightHashKey,
       b.LoadDateTime, b.ResourceSource, b.HubBookingHashKey, f.HubFlightHashKey, b.BookingId, f.KafkaPartition, f.KafkaOffset
FROM b JOIN f ON b.AirlineCode = f.AirlineCode AND b.FlightNumber = f.FlightNumber AND b.ScheduledDepartureTime = f.ScheduledDepartureTime
