"""flowmill: batch and streaming analytics jobs expressed as Spark DataFrame plans.

Sub-packages:

* ``sources``   - table loading, text/delimited/message readers and writers.
* ``functions`` - column expressions (tokenizers, strict parsers, scalar helpers).
* ``operators`` - DataFrame -> DataFrame building blocks (ranking, joins,
  keyed tables, ordered per-key folds, graph and numeric iterations).
* ``plans``     - end-to-end jobs over named tables, each runnable as
  ``job(spark, root)`` where ``root`` is a folder of Parquet tables.
* ``streaming`` - Structured Streaming runners and stateful operators.
"""

__all__ = ["session"]


def _ship_by_value() -> None:
    """Serialise this package's functions by value inside Python UDFs.

    Executors then need no copy of the package on their path: a pandas UDF
    defined here carries its code with the task.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
