WITH b AS (SELECT *, md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS HubFlightHashKey FROM booking)
SELECT BookingId, md5(concat_ws('||', md5(coalesce(BookingRef, '')), HubFlightHashKey)) AS LinkBookingFlightHashKey,
       HubFlightHashKey, AirlineCode, FlightNumber, ScheduledDepartureTime
FROM b WHERE HubFlightHashKey NOT IN (SELECT md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) FROM flight)
