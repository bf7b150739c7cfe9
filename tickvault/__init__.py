"""tickvault: a Spark-native market-price lakehouse.

Raw snapshot documents land in a raw zone, become a typed silver table, and feed a star schema:
staged ticks, a type-2 asset dimension, a calendar, a latest-price fact and an intraday fact with
time-window indicators and forward-looking training labels. Trading signals, data-quality reports
and streaming variants are built on top. Every job is a DataFrame plan; the driver only ever
receives single-row results and small lists bounded by time or partitions (touched partition
values, an hourly run schedule), never rows of the data.
"""

__version__ = "0.1.0"
