"""tallyline: turn changing invoice tables into a replayable log of nested documents on Spark.

The library covers the whole path of a change-data pipeline:

* ``sources``   read source tables and keyed topic folders, extract changed rows by mark,
                write and read Avro and JSON exports;
* ``functions`` column expressions (epoch milliseconds, item lists, name normal form);
* ``operators`` DataFrame -> DataFrame steps: record transforms, the interval left join,
                the order-dependent document fold, windows, sketches, audits and checks;
* ``plans``     composed batch jobs, each a function of ``(spark, tables_dir)``;
* ``streaming`` the same pipeline as Structured Streaming queries with checkpointed state.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
