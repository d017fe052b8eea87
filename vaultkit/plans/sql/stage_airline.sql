SELECT *, md5(coalesce(AirlineCode, '')) AS HubAirlineHashKey, TIMESTAMP '2025-02-01 00:00:00' AS LoadDateTime,
       'FlightSearchDb.dbo.Airline' AS ResourceSource
FROM airline
