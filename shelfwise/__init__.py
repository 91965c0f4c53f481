"""shelfwise: product recommendation and review analytics on Spark DataFrames.

Sub-packages:
  sources    typed table readers and writers
  functions  column functions (text, JSON, scores, histograms)
  operators  DataFrame-to-DataFrame operators (joins, rankings, similarity, events)
  plans      end-to-end jobs over a folder of tables
  streaming  Structured Streaming forms of the metric and ingestion jobs
"""

import sys


def _ship_task_code_by_value() -> None:
    """Serialise this package's functions by value inside Python tasks.

    Pandas functions run by ``applyInPandas`` / ``mapInPandas`` call helpers
    of this package; pickled by value they reach executors that do not have
    the package installed.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_task_code_by_value()
