SELECT KafkaPartition, KafkaOffset, ActualDepartureText,
       TRY_CAST(TRY_CAST(split_part(split_part(ActualDepartureText, ' ', 2), ':', 1) AS INTEGER) * 10000::BIGINT AS INTEGER) AS HourKey
FROM flight
