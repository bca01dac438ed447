"""trendcorr: measure how a signal found in review text tracks a cumulative case series.

The package is a set of Spark DataFrame operators and jobs:

* ``trendcorr.functions`` - Column expressions (text cleaning, keyword flags,
  strict date parsing, week labels, Pearson r from exact sums, JSON payloads).
* ``trendcorr.sources`` - input tables, catalog tables, JDBC, web pages and
  HTML extraction.
* ``trendcorr.operators`` - DataFrame to DataFrame steps over reviews, case
  reports, case API responses, crawled pages and tracker series.
* ``trendcorr.plans`` - composed jobs (weekly correlation, incremental loads,
  refreshes, reports) and the named queries that run them over a folder of
  Parquet tables.
* ``trendcorr.streaming`` - Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
