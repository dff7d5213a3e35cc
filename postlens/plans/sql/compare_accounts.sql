WITH accounts AS (SELECT handle, subject, followers FROM ${profiles})
SELECT *,
       followers / nullif((SELECT sum(followers) FROM accounts), 0) AS follower_share,
       (SELECT max(followers) FROM accounts) - followers AS gap_to_leader,
       IF(followers IS NULL, NULL, (SELECT 1 + count(*) FROM accounts b WHERE b.followers > a.followers))::INTEGER
           AS follower_rank,
       (SELECT sum(followers) FROM accounts b WHERE b.subject = a.subject)::BIGINT AS subject_followers
FROM accounts a
