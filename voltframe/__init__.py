"""voltframe: Spark-native processing of metered electricity-market series.

The package turns raw hourly and daily market series into daily model
features, draws reproducible splits and scoring batches, trains and scores
boosted-tree price models with MLlib, and monitors served predictions, in
batch and with Structured Streaming.

Layout:

* ``functions``  column expressions (hour slots, number parsing, hashing, metrics)
* ``sources``    table readers and writers, file discovery, the series API transport
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      end-to-end jobs composed from the operators
* ``streaming``  Structured Streaming forms of ingestion, scoring and monitoring
"""

__version__ = "0.1.0"
