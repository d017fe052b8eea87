SELECT KafkaPartition, KafkaOffset, ActualDepartureText,
       replace(split_part(ActualDepartureText, ' ', 1), '-', '') AS DateKey
FROM flight
