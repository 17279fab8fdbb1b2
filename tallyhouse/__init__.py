"""Business and product analytics jobs on Apache Spark.

``functions`` contains column expressions, ``operators`` the DataFrame transformations built from
them, ``sources`` the readers and writers, ``plans`` the reports and batch jobs of each business
domain, and ``streaming`` the jobs that update results incrementally as files arrive.
"""

__version__ = "0.2.0"
