"""Routes shared by the plans. Each keys on the ``random`` field and targets ``random<key>``."""

from topicyard.operators.routing import Route

LISTED_KEYS_ROUTE = Route(values=("1", "2", "3"))
NUMERIC_KEYS_ROUTE = Route(digits_only=True)
ALL_KEYS_ROUTE = Route()
