"""Sales and customer analytics as PySpark jobs.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` handles
I/O, and ``plans`` and ``streaming`` compose them into schedulable jobs.
"""

__version__ = "0.1.0"
