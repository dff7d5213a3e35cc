WITH authors AS (
    SELECT subject, channel, day, author_id, sum(polarity) AS balance FROM ${scored_posts} GROUP BY ALL
), votes AS (
    SELECT subject, channel, day, count(author_id) AS n_authors,
           count(author_id) FILTER (balance > 0) AS authors_for,
           count(author_id) FILTER (balance < 0) AS authors_against
    FROM authors
    GROUP BY ALL
)
SELECT * FROM ${feed_days} JOIN votes USING (subject, channel, day) WHERE channel = 'public'
