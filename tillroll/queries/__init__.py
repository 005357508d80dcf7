"""Entry points for all reports and jobs, taking a session and an input table directory: `query(spark, data_dir)`.

Jobs that write data also accept a `location`, which defaults to scratch space. The `sql` directory contains
equivalent DuckDB SQL for most queries, and the tests compare the results of the two implementations.
"""
