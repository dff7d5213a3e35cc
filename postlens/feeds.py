"""Channel names and key columns for feeds and posts."""

OFFICIAL = "official"
PUBLIC = "public"
CHANNELS = (OFFICIAL, PUBLIC)

FEED = ["channel", "subject"]

# A post that mentions two subjects appears in both feeds, so its id alone is not a unique key.
POST_KEY = [*FEED, "str_id"]

POST_FIELDS = ["str_id", "created_at", "full_text", "favorite_count", "retweet_count"]
