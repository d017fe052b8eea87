WITH RECURSIVE
  nodes AS (SELECT upper(trim(AirportCode)) AS n FROM airport WHERE AirportCode IS NOT NULL
            UNION SELECT upper(trim(AirportCode)) FROM partner_airport WHERE AirportCode IS NOT NULL
            UNION SELECT upper(trim(a)) FROM (SELECT unnest(Aliases) AS a FROM partner_airport) WHERE a IS NOT NULL),
  e1 AS (SELECT upper(trim(AirportCode)) AS a, upper(trim(al)) AS b
         FROM (SELECT AirportCode, unnest(Aliases) AS al FROM partner_airport) WHERE al IS NOT NULL AND AirportCode IS NOT NULL),
  edges AS (SELECT a, b FROM e1 UNION SELECT b, a FROM e1),
  reach(n, m) AS (SELECT n, n FROM nodes UNION SELECT r.n, e.b FROM reach r JOIN edges e ON r.m = e.a)
SELECT n AS NormalizedCode, min(m) AS MasterCode FROM reach GROUP BY n
