"""tickflow: price ticks from change-data-capture feeds, on Spark.

Decodes change messages into a time-ordered tick table and computes open, high,
low and close bars, last-hour views on a chosen clock, and drawdown figures,
with the same DataFrame operators serving batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
