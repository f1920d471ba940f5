WITH taken AS (
    SELECT user_id, level, ts, event_id, make_timestamp(ts * 1000)::DATE AS day
    FROM staging_events WHERE ts IS NOT NULL AND level IN ('free', 'paid') AND user_id <> ''
), standings AS (
    SELECT balance_date, arg_max(level, (ts, event_id)) AS closing,
           arg_max(level, (ts, event_id)) FILTER (day < balance_date) AS opening
    FROM (SELECT DISTINCT day AS balance_date FROM taken) JOIN taken ON day <= balance_date
    GROUP BY balance_date, user_id
)
SELECT balance_date,
       count(*) FILTER (opening IS NULL AND closing = 'free') AS new_free,
       count(*) FILTER (opening IS NULL AND closing = 'paid') AS new_paid,
       count(*) FILTER (opening = 'free' AND closing = 'paid') AS upgrades,
       count(*) FILTER (opening = 'paid' AND closing = 'free') AS downgrades,
       count(*) FILTER (closing = 'free') AS free_users,
       count(*) FILTER (closing = 'paid') AS paid_users
FROM standings GROUP BY balance_date
