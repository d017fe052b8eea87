SELECT *, 'FlightSearchDb.dbo.Booking' AS ResourceSource FROM booking
