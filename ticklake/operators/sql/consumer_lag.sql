WITH latest AS (
  SELECT group_id, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, "partition"
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM group_commits
  ) WHERE rn = 1
),
rec AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
ends AS (SELECT "partition", max("offset") + 1 AS end_offset FROM rec GROUP BY "partition")
SELECT l.group_id, l."partition", l.committed_offset, ends.end_offset,
       (SELECT count(*) FROM rec WHERE rec."partition" = l."partition" AND rec."offset" >= l.committed_offset) AS lag
FROM latest l LEFT JOIN ends USING ("partition")
