"""Spark-native analytics for customer-support conversations.

The package rebuilds reply threads into support cases, carves leakage-free
evaluation splits, builds a lexical / vector-space retrieval index as plain
tables, classifies intents, drafts and scores replies, routes cases to
automatic handling or escalation, and reports evaluation metrics -- all as
DataFrame transformations that Catalyst can optimise and that scale with the
input tables.

Layout:

* ``sources``   -- fixed table schemas, readers and writers.
* ``functions`` -- reusable Column expressions (text, rules, ordering).
* ``operators`` -- DataFrame -> DataFrame building blocks, one module per stage.
* ``plans``     -- end-to-end jobs that chain operators and write outputs.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``jobs``      -- one ``(spark, data_dir) -> DataFrame`` callable per query.
"""

__version__ = "0.1.0"
