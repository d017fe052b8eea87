SELECT *, md5(coalesce(AirportCode, '')) AS HubAirportHashKey, TIMESTAMP '2025-02-01 00:00:00' AS LoadDateTime,
       'FlightSearchDb.dbo.Airport' AS ResourceSource
FROM airport
