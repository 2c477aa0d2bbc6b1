"""Allowed label values shared by tables, models and reports."""

# Channels that feedback comes from.
SOURCES = (
    "amazon_review",
    "twitter",
    "support_ticket",
    "yelp",
    "clothing_review",
    "manual",
)

SENTIMENTS = ("positive", "neutral", "negative")

# Allowed topics for new results. Historical rows may contain other labels.
TOPICS = (
    "UI/UX Issue",
    "Performance Issue",
    "Bug / Error",
    "Billing Issue",
    "Feature Request",
    "Feature Praise",
    "Customer Support",
    "General Positive",
    "General Negative",
    "Shipping / Delivery",
    "Other",
)

# Generic topics that do not identify a specific subject.
CATCH_ALL_TOPICS = ("General Positive", "General Negative", "Other")

SEVERITIES = ("info", "warning", "critical")

# Ticket priorities assigned by help desk staff, in ascending order.
STAFF_GRADES = ("low", "medium", "high", "critical")

RUN_STATUSES = ("running", "success", "failed")
