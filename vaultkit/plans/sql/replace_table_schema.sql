SELECT *, CAST(NULL AS DATE) AS BookedDate FROM booking WHERE BookedAt < TIMESTAMP '2024-01-01 00:00:00'
UNION ALL
SELECT *, CAST(BookedAt AS DATE) AS BookedDate FROM booking WHERE BookedAt >= TIMESTAMP '2024-01-01 00:00:00'
