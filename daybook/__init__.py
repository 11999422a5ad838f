"""daybook: turn daily source-system extracts into verified, date-partitioned tables.

The package reads landed change-data-capture, record-typed delimited and fixed-width
lines against the column lists declared in configuration, sets bad lines aside with
reasons, labels rows against end-of-day cut-offs, replays change logs into daily open
images and closed-version history, reconciles landed counts with the sources' control
totals, and publishes layers partition by partition.

Everything is expressed with DataFrame and Spark SQL operations; payload rows never
pass through the Python driver.
"""

__all__ = ["session", "sources", "functions", "operators", "sinks", "plans", "streaming"]
