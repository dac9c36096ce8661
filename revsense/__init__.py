"""Review sentiment analytics on Spark.

The package turns an archive or live stream of product-review messages into
scored reviews, per-product statistics, spike alerts and dashboard figures,
and trains the TF-IDF + logistic-regression model that scores the reviews.
Every function takes and returns Spark DataFrames; no review text is ever
collected to the driver.

Layout:

* ``functions`` - Column expressions shared by batch and streaming code
  (Python-compatible rounding, white-space stripping, the metrics).
* ``sources``   - readers for the stored tables and the message topic.
* ``operators`` - DataFrame -> DataFrame building blocks (decoding, stats,
  windows, reports, corpus handling, text features, publishing).
* ``plans``     - runnable jobs over a folder of tables (training, scoring,
  batch upserts, dashboard refresh).
* ``streaming`` - the Structured Streaming jobs (score and store, counters,
  spike alerts, quarantine, windowed spikes).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
