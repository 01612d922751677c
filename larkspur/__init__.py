"""larkspur: product popularity and k-center clustering as Spark DataFrame jobs.

Every operator takes DataFrames and returns a DataFrame whose result does not
depend on how the input is partitioned.  Subpackages:

- ``sources``: parsers for raw sales and point text, and table loading.
- ``functions``: column expressions (Euclidean distance, nearest center).
- ``operators``: retail popularity, geometry joins and k-center solvers.
- ``plans``: end-to-end reports over a folder of tables.
- ``streaming``: Structured Streaming versions of the popularity and depot jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
