SELECT * FROM ${feed_days} WHERE channel = 'official'
