-- Messages more than 5 s behind the latest time of earlier offsets in their partition.
WITH m AS (SELECT DISTINCT topic, part_no, msg_offset, ts FROM topic_messages),
p AS (SELECT *, max(ts) OVER (PARTITION BY topic, part_no ORDER BY msg_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts FROM m)
SELECT topic, part_no, msg_offset, ts, max_prior_ts,
       CAST(epoch_us(max_prior_ts) - epoch_us(ts) AS BIGINT) AS delay_us
FROM p WHERE epoch_us(max_prior_ts) - epoch_us(ts) > 5000000
