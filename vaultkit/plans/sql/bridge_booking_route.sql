WITH f AS (SELECT md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS k, DepartureAirportCode, ArrivalAirportCode,
                  row_number() OVER (PARTITION BY md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) ORDER BY IngestTime DESC, KafkaPartition DESC, KafkaOffset DESC) AS rn
           FROM flight),
     cur AS (SELECT * FROM f WHERE rn = 1),
     b AS (SELECT BookingId, md5(coalesce(BookingRef, '')) AS bk, md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS fk FROM booking)
SELECT BookingId, md5(concat_ws('||', bk, fk)) AS LinkBookingFlightHashKey, bk AS HubBookingHashKey, fk AS HubFlightHashKey,
       CASE WHEN cur.k IS NULL THEN NULL ELSE md5(coalesce(cur.DepartureAirportCode, '')) END AS HubDepartureAirportHashKey,
       CASE WHEN cur.k IS NULL THEN NULL ELSE md5(coalesce(cur.ArrivalAirportCode, '')) END AS HubArrivalAirportHashKey,
       cur.DepartureAirportCode, cur.ArrivalAirportCode
FROM b LEFT JOIN cur ON b.fk = cur.k
