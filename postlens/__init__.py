"""Sentiment, topic and audience analytics over social posts, on Apache Spark.

A *subject* is a candidate. A *feed* is a (subject, channel) pair, where the channel is ``official``
for posts by the subject's accounts or ``public`` for posts about the subject.
"""

__version__ = "0.1.0"
