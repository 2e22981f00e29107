-- Per UTC day of change: changes, late ones (over an hour), re-delivered ones, longest delay.
WITH per_change AS (
    SELECT change_id, min(changed_at) AS changed_at, min(received_at) AS received_at, count(*) AS copies
    FROM admission_changes GROUP BY change_id
), delays AS (
    SELECT CAST(timezone('UTC', changed_at) AS DATE) AS change_date,
           CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000.0) AS BIGINT) AS delay,
           copies
    FROM per_change
)
SELECT change_date,
       CAST(count(*) AS BIGINT) AS changes,
       CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS late_changes,
       CAST(count(*) FILTER (WHERE copies >= 2) AS BIGINT) AS redelivered_changes,
       max(delay) AS max_delay_seconds
FROM delays GROUP BY change_date
