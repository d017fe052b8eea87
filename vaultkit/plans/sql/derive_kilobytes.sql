SELECT KafkaPartition, KafkaOffset, PayloadBytes, CAST(CAST(PayloadBytes AS DOUBLE) / 1024.0 AS FLOAT) AS PayloadKB
FROM flight
