"""clickflow: clickstream, text and table analytics on Spark DataFrames.

Batch jobs live in :mod:`clickflow.plans`, streaming jobs in
:mod:`clickflow.streaming`.  Both are built from the column functions in
:mod:`clickflow.functions`, the readers and writers in :mod:`clickflow.sources`
and the DataFrame operators in :mod:`clickflow.operators`.
"""

__version__ = "0.1.0"
