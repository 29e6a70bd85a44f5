"""feedlens: product analytics for the event logs of an app with a content feed and a messenger.

Every operator takes and returns Spark DataFrames and leaves planning to Catalyst.
Sub-packages:

- ``sources``: declared schemas, log readers, templated SQL, sinks and ingestion.
- ``functions``: column expressions shared by operators (action tests, safe ratios,
  statistical tails, hashed random draws).
- ``operators``: the daily roll-up, reports, cohorts, anomaly detection and experiments.
- ``plans``: end-to-end jobs that read a data folder, run operators and write sinks.
- ``streaming``: Structured Streaming forms of the bucket metrics, daily KPIs and alerts.
"""

__version__ = "0.1.0"
