SELECT KafkaPartition, KafkaOffset, PayloadBytes,
       CAST(CAST(PayloadBytes AS DOUBLE) / 1048576.0 AS FLOAT) AS PayloadMB,
       CAST(CAST(PayloadBytes AS DOUBLE) / 1073741824.0 AS FLOAT) AS PayloadGB
FROM flight
