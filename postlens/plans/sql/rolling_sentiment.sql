WITH days AS (
    SELECT channel, subject, day, count(label) AS n, coalesce(sum(polarity), 0) AS balance
    FROM ${scored_posts}
    GROUP BY ALL
), calendar AS (
    SELECT channel, subject, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM days
    GROUP BY channel, subject
)
SELECT channel, subject, c.day,
       sum(IF(d.day = c.day, n, 0))::BIGINT AS n_labelled,
       sum(IF(d.day > c.day - 7, n, 0))::BIGINT AS week_labelled,
       sum(IF(d.day > c.day - 7, balance, 0)) / nullif(week_labelled, 0) AS week_net,
       sum(balance) / nullif(sum(n), 0) AS running_net
FROM calendar c
JOIN days d USING (channel, subject)
WHERE d.day <= c.day
GROUP BY channel, subject, c.day
