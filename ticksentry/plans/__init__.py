"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write output run their job in a new directory under the shared workspace and return
what the job wrote there. The data directory is treated as read-only.
"""
