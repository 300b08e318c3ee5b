"""Operating defaults of the monitoring jobs.

Every operator takes these as keyword parameters; the values here are the
defaults the live service runs with.
"""

# Event-time window width and watermark delay of the live counting queries.
WINDOW = "10 seconds"
WINDOW_SECONDS = 10
WATERMARK_DELAY = "20 seconds"

# Micro-batch trigger of the live queries.
TRIGGER_INTERVAL = "10 seconds"

# Session settings that name the brokers, the topic, the two count stores and the table of rejected requests.
BROKERS_CONF = "spark.windlog.brokers"
TOPIC_CONF = "spark.windlog.topic"
ERROR_INDEX_CONF = "spark.windlog.index.errors"
REQUEST_INDEX_CONF = "spark.windlog.index.requests"
REJECTS_CONF = "spark.windlog.rejects"
TOPIC = "service-logs"

# Names of the two count stores and the level that counts as an error.
ERROR_INDEX = "error-counts"
REQUEST_INDEX = "request-counts"
ERROR_LEVEL = "ERROR"

# Dashboard grading: above WARNING_ABOVE is a warning, above CRITICAL_ABOVE critical.
WARNING_ABOVE = 10
CRITICAL_ABOVE = 30

# Error-rate alarm fires when the rounded percentage is above this.
ALARM_ABOVE = 20.0

# Length of the recent-events feed, and of the peek / latest listings.
FEED_LENGTH = 50
PEEK_LENGTH = 5
LATEST_LENGTH = 5

# Services kept per bucket by the per-bucket ranking.
TOP_SERVICES = 10

# Automatic bucket widths in seconds, smallest first, and the most buckets a
# range may be split into: 10 s, 30 s, 1 m, 5 m, 10 m, 30 m, 1 h, 3 h, 12 h, 1 d, 7 d, 30 d.
AUTO_WIDTHS_S = (10, 30, 60, 300, 600, 1800, 3600, 10800, 43200, 86400, 604800, 2592000)
MAX_BUCKETS = 50

# Burst size limits of an event-injection request.
MIN_BURST = 1
MAX_BURST = 1000

# Scenario weights by level for generated traffic; any other level weighs OTHER_WEIGHT.
LEVEL_WEIGHTS = {"INFO": 60, "WARN": 25, "ERROR": 15}
OTHER_WEIGHT = 10

# Events per second of generated traffic (one timestamp second per 20 rows).
GENERATED_EVENTS_PER_SECOND = 20

# Label used for a NULL service or level where a map key is required.
NULL_KEY = "(null)"
