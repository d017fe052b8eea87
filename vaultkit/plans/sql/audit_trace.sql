SELECT 'flight' AS table_name, 'Kafka' AS ResourceSource, count(*) AS row_count, min(IngestTime) AS first_load, max(IngestTime) AS last_load FROM flight
UNION ALL
SELECT 'airport_revision', 'FlightSearchDb.dbo.Airport', count(*), min(ExtractedAt), max(ExtractedAt) FROM airport_revision
UNION ALL
SELECT 'booking', 'FlightSearchDb.dbo.Booking', count(*), min(BookedAt), max(BookedAt) FROM booking
UNION ALL
SELECT 'partner_airport', 'PartnerFeed.airports', count(*), min(UpdatedAt), max(UpdatedAt) FROM partner_airport
