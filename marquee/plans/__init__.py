"""Named reports. Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the movie tables as ``<name>.parquet``. The ``*_SQL``
constants beside the reports state the same results in DuckDB SQL over views named after the
tables; the tests compare the two.
"""
