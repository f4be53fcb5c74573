"""strainmap: malware-sample similarity analytics on Spark.

Analyser reports are staged, decompressed and deduplicated, turned into
fixed-width feature blocks, merged per sample, scaled and label-encoded for a
two-branch multi-label network.  The network's 29 logits form a similarity
index that answers exact nearest-neighbour questions as tables and graphs.

Every public function takes and returns Spark DataFrames or Columns; the
``plans`` package wires them into runnable jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value so Python workers need no install.

    On a cluster the package may also be shipped with ``--py-files``; by-value
    pickling keeps Arrow UDFs working when it is not.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
