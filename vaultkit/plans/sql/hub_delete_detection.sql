WITH v AS (SELECT k, AirportCode
           FROM (SELECT md5(coalesce(AirportCode, '')) AS k, AirportCode,
                        row_number() OVER (PARTITION BY md5(coalesce(AirportCode, '')) ORDER BY AirportCode NULLS FIRST) AS rn
                 FROM airport_revision)
           WHERE rn = 1)
SELECT k AS HubAirportHashKey, AirportCode, k NOT IN (SELECT md5(coalesce(AirportCode, '')) FROM airport) AS IsDeleted
FROM v
