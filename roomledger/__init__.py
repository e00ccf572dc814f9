"""roomledger: hotel booking data on Spark.

Daily room usage and availability, enriched booking listings and searches,
set-based validation and replay of booking, hotel and visitor requests, audits
of the stored tables, reproducible sample data and streaming variants of the
main jobs.  Every job is a function from DataFrames to DataFrames; nothing is
collected to the driver except scalars and small, bounded parameter lists.
"""

__version__ = "0.1.0"
