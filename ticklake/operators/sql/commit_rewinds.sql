WITH c AS (SELECT DISTINCT group_id, "partition", committed_at, committed_offset FROM group_commits),
g AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, "partition"
                                        ORDER BY committed_at, committed_offset) AS previous_offset
  FROM c
)
SELECT group_id, "partition", committed_at, committed_offset, previous_offset
FROM g WHERE committed_offset < previous_offset
