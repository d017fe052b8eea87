WITH m AS (SELECT md5(coalesce(AirportCode, '')) AS HashKey, 'HubAirport:' || coalesce(AirportCode, 'N') AS member FROM airport
           UNION ALL
           SELECT md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))), 'HubFlight:' || concat_ws('||', coalesce(AirlineCode, 'N'), coalesce(CAST(FlightNumber AS VARCHAR), 'N'),
                                                  coalesce(CAST(ScheduledDepartureTime AS VARCHAR), 'N')) FROM flight
           UNION ALL
           SELECT md5(coalesce(BookingRef, '')), 'HubBooking:' || coalesce(BookingRef, 'N') FROM booking
           UNION ALL
           SELECT md5(coalesce(AirlineCode, '')), 'HubAirline:' || coalesce(AirlineCode, 'N') FROM airline),
     d AS (SELECT DISTINCT HashKey, member FROM m)
SELECT HashKey, CAST(count(*) AS INTEGER) AS pair_count, list_sort(list(member)) AS members
FROM d GROUP BY HashKey HAVING count(*) >= 2
