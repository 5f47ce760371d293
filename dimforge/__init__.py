"""dimforge: dimensional modelling and product analytics as Spark DataFrame jobs.

The package is organised in layers:

* ``functions`` - Column expressions (time parsing, channel rules, bit packing,
  stable hashes, JSON property bags).  Pure JVM-side expressions, no UDFs.
* ``sources``   - reading inputs, typed reads with quarantine, and the writers
  (partitioned, bucketed, clustered, upsert) used to keep job state in a shared
  folder.
* ``operators`` - generic DataFrame -> DataFrame building blocks: cumulative
  snapshots, type 2 history, date lists, bitmaps, metric arrays, growth
  accounting, property graphs, data-quality checks and experiment analysis.
* ``plans``     - the named jobs that bind the operators to concrete tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
