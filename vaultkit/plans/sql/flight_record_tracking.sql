WITH f AS (SELECT md5(concat_ws('||', AirlineCode, CAST(FlightNumber AS VARCHAR), CAST(ScheduledDepartureTime AS VARCHAR))) AS HubFlightHashKey,
    CAST(IngestTime AS DATE) AS FeedDate, CAST(ScheduledDepartureTime AS DATE) AS departure FROM flight),
  d AS (SELECT HubFlightHashKey, unnest(generate_series(min(FeedDate), least(greatest(max(FeedDate), max(departure)),
    (SELECT max(FeedDate) FROM f)), INTERVAL 1 DAY))::DATE AS FeedDate FROM f GROUP BY HubFlightHashKey)
SELECT HubFlightHashKey, FeedDate, (HubFlightHashKey, FeedDate) IN (SELECT (HubFlightHashKey, FeedDate) FROM f) AS IsReported FROM d
