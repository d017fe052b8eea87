SELECT a.AirportCode AS airportcode, a.AiportName AS aiportname, a.IANATimeZone AS ianatimezone,
       a.LocationId AS locationid, a.City AS city, a.State AS state, a.PostalCode AS postalcode,
       a.CountryCode AS countrycode, r.ExtractedAt AS extractedat, r.BatchId AS batchid
FROM airport a JOIN airport_revision r ON a.LocationId = r.LocationId
