WITH r AS (SELECT md5(coalesce(AirportCode, '')) AS k, ExtractedAt AS t, AiportName, IANATimeZone, LocationId, City, State, PostalCode, CountryCode, AirportCode, BatchId,
                  concat_ws('||', CASE WHEN AiportName IS NULL THEN 'N' ELSE CAST(length(CAST(AiportName AS VARCHAR)) AS VARCHAR) || ':' || CAST(AiportName AS VARCHAR) END, CASE WHEN IANATimeZone IS NULL THEN 'N' ELSE CAST(length(CAST(IANATimeZone AS VARCHAR)) AS VARCHAR) || ':' || CAST(IANATimeZone AS VARCHAR) END, CASE WHEN LocationId IS NULL THEN 'N' ELSE CAST(length(CAST(LocationId AS VARCHAR)) AS VARCHAR) || ':' || CAST(LocationId AS VARCHAR) END, CASE WHEN City IS NULL THEN 'N' ELSE CAST(length(CAST(City AS VARCHAR)) AS VARCHAR) || ':' || CAST(City AS VARCHAR) END, CASE WHEN State IS NULL THEN 'N' ELSE CAST(length(CAST(State AS VARCHAR)) AS VARCHAR) || ':' || CAST(State AS VARCHAR) END, CASE WHEN PostalCode IS NULL THEN 'N' ELSE CAST(length(CAST(PostalCode AS VARCHAR)) AS VARCHAR) || ':' || CAST(PostalCode AS VARCHAR) END, CASE WHEN CountryCode IS NULL THEN 'N' ELSE CAST(length(CAST(CountryCode AS VARCHAR)) AS VARCHAR) || ':' || CAST(CountryCode AS VARCHAR) END) AS txt
           FROM airport_revision),
     c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k, t ORDER BY txt, AirportCode NULLS FIRST) AS rn FROM r) WHERE rn = 1),
     h AS (SELECT * FROM (SELECT *, lag(txt) OVER (PARTITION BY k ORDER BY t) AS prev FROM c) WHERE prev IS NULL OR prev <> txt)
SELECT k AS HubAirportHashKey, AirportCode, AiportName, IANATimeZone, LocationId, City, State, PostalCode, CountryCode, t AS ValidFrom,
       lead(t) OVER (PARTITION BY k ORDER BY t) AS ValidTo,
       lead(t) OVER (PARTITION BY k ORDER BY t) IS NULL AS IsCurrent
FROM h
