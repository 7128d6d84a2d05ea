"""tickflow: market price ticks from exchange frames to daily summaries, moving averages and alerts.

The library is a set of DataFrame -> DataFrame operators (``tickflow.operators``), scalar column
expressions (``tickflow.functions``), connectors (``tickflow.sources``), Structured Streaming jobs
(``tickflow.streaming``) and the batch jobs and named queries built from them (``tickflow.plans``).
Nothing runs at import time and no operator collects data to the driver.
"""

__version__ = "0.1.0"
