"""Predefined queries over a health survey data directory, each taking `(spark, data_dir)`.

The queries compose operators and jobs over the tables described in `rowcast.plans.inputs`, and
write any working files to a new directory under `spark.checkpoint.dir`. Queries expressible in
plain SQL have a DuckDB equivalent in an adjacent `*_SQL` constant; the tests compare the results.
"""
