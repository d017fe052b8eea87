SELECT md5(coalesce(AirportCode, '')) AS HubAirportHashKey, UpdatedAt AS LoadDateTime,
       'PartnerFeed.airports' AS ResourceSource, AiportName, City, CountryCode,
       Location.Latitude AS Latitude, Location.Longitude AS Longitude, Location.ElevationFt AS ElevationFt, Aliases
FROM partner_airport
