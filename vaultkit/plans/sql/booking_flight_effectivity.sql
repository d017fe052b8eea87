WITH b AS (SELECT md5(coalesce(BookingRef, '')) AS bk, BookedAt, BookingId, md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS fk FROM booking),
     w AS (SELECT *, lag(fk) OVER (PARTITION BY bk ORDER BY BookedAt, BookingId) AS prev,
                  row_number() OVER (PARTITION BY bk ORDER BY BookedAt, BookingId) AS rn FROM b),
     s AS (SELECT * FROM w WHERE rn = 1 OR prev <> fk)
SELECT bk AS HubBookingHashKey, BookingId, fk AS HubFlightHashKey, BookedAt AS StartTime,
       lead(BookedAt) OVER (PARTITION BY bk ORDER BY BookedAt, BookingId) AS EndTime
FROM s
