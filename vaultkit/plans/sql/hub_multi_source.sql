WITH r AS (SELECT md5(coalesce(AirportCode, '')) AS k, TIMESTAMP '2025-02-01 00:00:00' AS t, 'FlightSearchDb.dbo.Airport' AS src, AirportCode FROM airport
           UNION ALL
           SELECT md5(coalesce(AirportCode, '')), TIMESTAMP '2025-02-01 00:00:00', 'PartnerFeed.airports', AirportCode FROM partner_airport)
SELECT k AS HubAirportHashKey, t AS LoadDateTime, src AS ResourceSource, AirportCode
FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY t, src, AirportCode NULLS FIRST) AS rn FROM r)
WHERE rn = 1
