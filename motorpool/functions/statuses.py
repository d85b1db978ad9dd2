"""Status and role value lists, compared exactly (case and spaces matter)."""

# The four booking statuses the schema allows.
BOOKING_STATUSES = ("pending", "confirmed", "cancelled", "completed")

# Statuses that occupy a car: a new request may not overlap them.
BLOCKING = ("pending", "confirmed")

# Statuses counted as real use by the rankings.
USED = ("confirmed", "completed")

# Statuses shown on the public schedule and the export.
VISIBLE = ("pending", "confirmed", "completed")

# The three roster trip statuses.
TRIP_STATUSES = ("scheduled", "completed", "cancelled")

# Account roles.
USER_ROLES = ("user", "admin")
