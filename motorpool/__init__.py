"""motorpool: reservation and fleet analytics for a company car pool, on Spark.

Tables (car types, cars, drivers, accounts, bookings, roster trips) and their change
inputs (booking requests, status changes, partial edits, roster lines, sign-ups, the API
request log) are read as typed DataFrames.  Operators are DataFrame -> DataFrame functions
built from Spark's own relational operators, so Catalyst prunes, pushes down and plans the
shuffles.  ``motorpool.plans`` wires tables to operators as ready-to-run jobs;
``motorpool.streaming`` runs the change-driven jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
