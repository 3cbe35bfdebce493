"""Named jobs: functions of ``(spark, data_dir)`` returning a DataFrame.

Each module also holds reference SQL (DuckDB dialect, over views named like
the tables) for the jobs whose result is fixed exactly; tests compare the two.
"""
