WITH f AS (SELECT md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS k, AirlineCode, FlightNumber, ScheduledDepartureTime,
                  row_number() OVER (PARTITION BY md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) ORDER BY IngestTime, KafkaPartition, KafkaOffset) AS rn FROM flight),
     b AS (SELECT DISTINCT md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS k, BookingId, Passengers FROM booking),
     agg AS (SELECT k, count(*) AS booking_count, sum(Passengers) AS passenger_total FROM b GROUP BY k)
SELECT f.k AS HubFlightHashKey, AirlineCode, FlightNumber, ScheduledDepartureTime,
       CAST(coalesce(booking_count, 0) AS BIGINT) AS booking_count, CAST(coalesce(passenger_total, 0) AS BIGINT) AS passenger_total
FROM f LEFT JOIN agg ON f.k = agg.k WHERE rn = 1
