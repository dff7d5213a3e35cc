"""Training, persistence and inference for sentiment, topic and word class models."""
