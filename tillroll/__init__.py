"""tillroll: collect, profile, cleanse, convert and load retail sales with Spark.

The package is a set of plain functions over DataFrames:

- ``functions``: column expressions (time parsing, value repair, data rules, JSON checks).
- ``operators``: DataFrame-to-DataFrame steps (profiling, charts, rates, currency, ranking).
- ``sources`` / ``sinks``: tables, CSV exports, JDBC, REST, warehouse tables, keyed upserts.
- ``streaming``: Structured Streaming jobs over extract deliveries, rate responses and files.
- ``plans``: the ready-made retail jobs, each callable as ``job(spark, data_dir)``.
"""

__version__ = "0.1.0"
