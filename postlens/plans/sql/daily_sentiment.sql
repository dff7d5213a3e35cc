SELECT * FROM ${feed_days}
