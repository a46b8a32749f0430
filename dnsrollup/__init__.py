"""Batch and streaming DNS resolver log analytics on PySpark.

``dnsrollup.jobs`` contains the runnable jobs. They are built from ``operators`` (DataFrame
transformations), ``streaming`` (micro-batch consumers) and ``learning`` (models), which in turn
depend on ``functions``, ``plans``, ``sources`` and ``sinks``.
"""

__version__ = "0.1.0"
