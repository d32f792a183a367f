"""forumlens: analytics for question-and-answer community data dumps on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``forumlens.operators``),
column functions (``forumlens.functions``), sources and sinks (``forumlens.sources``),
report jobs and per-query entry points (``forumlens.plans``) and streaming jobs
(``forumlens.streaming``). No session is created at import time.
"""

__version__ = "0.1.0"
