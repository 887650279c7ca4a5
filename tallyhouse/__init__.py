"""A county-level warehouse of epidemic counts, built and analysed with PySpark.

``tallyhouse.jobs`` lists the jobs that can be run on a data directory. The jobs are composed from
``sources`` (readers and writers), ``functions`` (column expressions) and ``operators`` (DataFrame transforms).
"""

__version__ = "0.1.0"
