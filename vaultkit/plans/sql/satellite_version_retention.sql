WITH c AS (SELECT DISTINCT * FROM table_commit),
  s AS (SELECT *, lag(VersionFolder) OVER w AS previous, lead(CommitId) OVER w IS NULL AS current
    FROM c WINDOW w AS (PARTITION BY TableName ORDER BY CommittedAt, CommitId))
SELECT previous AS VersionFolder, max(CommittedAt) AS SupersededAt FROM s
WHERE previous <> VersionFolder AND previous NOT IN (SELECT VersionFolder FROM s WHERE current)
GROUP BY previous HAVING max(CommittedAt) < TIMESTAMP '2025-02-01 00:00:00' - INTERVAL 30 DAY
