"""shardwise: census-income data work on Spark.

Raw CSV shards delivered by collection nodes are landed, staged, unified,
profiled, cleaned and turned into features; an elastic-net logistic income
classifier is trained, tuned and evaluated on the whole table or per node, and
pending scoring requests are scored in batch or as a stream.

Packages:

* ``functions``  -- column expressions (cell parsing, cleaning rules).
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``sources``    -- reading and writing tables, staging, metric stores.
* ``plans``      -- end-to-end jobs taking ``(spark, tables_dir)``.
* ``streaming``  -- Structured Streaming jobs over landed loads and requests.
"""

__version__ = "0.1.0"
