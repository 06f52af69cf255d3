"""ledgerlens: data-reliability operators for inventory scanner feeds on Apache Spark.

Every public operator takes and returns Spark DataFrames.  The layers follow the
usual medallion layout: ``sources`` reads and lands raw tables, ``operators``
holds the cleansing, flagging, repair, profiling, contract and inventory logic,
``plans`` composes them into the bronze and silver layers and the runnable jobs,
and ``streaming`` runs the row-local part of the ingest on arriving files.
"""

from ledgerlens.params import DEFAULTS, Params

__all__ = ["DEFAULTS", "Params"]
