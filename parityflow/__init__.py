"""parityflow: Spark jobs that move reference-data tables between systems and prove they arrived.

Sub-packages:

* ``sources``   - table readers and writers (Parquet, JDBC, snapshot tables).
* ``functions`` - Column-level helpers (ISO-8601 instants, row fingerprints, JSON checks).
* ``operators`` - DataFrame -> DataFrame building blocks (migration, reconciliation,
  versioned state, run analytics, log analytics, alert throttling).
* ``plans``     - end-to-end jobs over a folder of tables, one function per job.
* ``streaming`` - Structured Streaming forms of the jobs that run continuously.
"""

__version__ = "0.1.0"
