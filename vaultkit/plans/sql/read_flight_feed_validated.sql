SELECT KafkaPartition, KafkaOffset, reason IS NULL AS is_valid, reason
FROM (SELECT KafkaPartition, KafkaOffset,
             CASE WHEN AirlineCode IS NULL OR trim(AirlineCode) = '' THEN 'missing AirlineCode'
                  WHEN FlightNumber IS NULL THEN 'missing FlightNumber'
                  WHEN ScheduledDepartureTime IS NULL THEN 'missing ScheduledDepartureTime' END AS reason
      FROM flight)
