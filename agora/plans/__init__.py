"""Jobs over a folder of forum tables: each takes ``(spark, root)`` and returns
the result DataFrame, writing the tables the job publishes below the shared
work folder (``spark.checkpoint.dir``).

Several jobs carry a reference SQL text beside them (``*_SQL`` constants) that
states the same result over the tables registered as views by name; the tests
run it in DuckDB and compare.
"""
