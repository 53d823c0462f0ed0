"""recordflow: typed tables and reports from raw text lines and message logs, on Spark.

Layers, from the bottom up:

* ``functions``  Column expressions (tokenizers, strict number parsing, Avro datums,
  UTF-8 repair, report formatting).  Everything stays inside whole-stage codegen.
* ``sources`` / ``sinks``  reading line tables and message logs, writing text
  reports, ordered outputs, per-batch committed tables and topic landing folders.
* ``operators``  reusable DataFrame transforms: aggregation helpers, joins against a
  collapsed dimension, ordered layouts, chunked sequence analytics, sketches.
* ``plans``  the record jobs as ``DataFrame -> DataFrame`` functions.
* ``streaming``  the same plans as checkpointed Structured Streaming queries.
* ``jobs``  runnable entry points ``(spark, tables_dir) -> DataFrame`` that read the
  line tables, run a plan, write what the job must write and return the result.
"""

__version__ = "0.1.0"
