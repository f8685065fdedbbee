"""Jobs: each reads the raw tables from a data folder and returns (or writes)
a result, composing the sources and operators of the package.

Every job function takes ``(spark, data_dir)`` and returns a DataFrame
without acting on it; the ``write_*`` functions run the jobs that land
outputs.
"""
