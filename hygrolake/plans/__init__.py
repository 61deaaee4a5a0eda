"""Jobs: compositions of operators over stored tables, with their sinks and cursors.

Every public function of :mod:`hygrolake.plans.reports` takes ``(spark,
tables_dir)`` - a folder holding one Parquet dataset per table - and returns
the job's result as a DataFrame.
"""
