WITH codes AS (SELECT AirportCode AS code FROM airport
               UNION ALL SELECT AirportCode FROM partner_airport
               UNION ALL SELECT AirportCode FROM airport_revision
               UNION ALL SELECT DepartureAirportCode FROM flight
               UNION ALL SELECT ArrivalAirportCode FROM flight),
     d AS (SELECT DISTINCT code FROM codes WHERE code IS NOT NULL)
SELECT upper(trim(code)) AS NormalizedCode, CAST(count(*) AS INTEGER) AS variant_count, list_sort(list(code)) AS variants
FROM d GROUP BY upper(trim(code)) HAVING count(*) >= 2
