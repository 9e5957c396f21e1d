"""authwatch: SSH brute-force detection and reporting on Spark.

The package turns raw sshd logs, landed JSON events and stream deliveries into
typed authentication events, per-IP reputation, sliding-window brute-force
alerts and a ranked list of offenders, plus data-quality audits, threshold
calibration and pipeline telemetry.  Every operator is a function from
DataFrames to a DataFrame, so the same logic runs in batch jobs and inside
Structured Streaming micro-batches.
"""

from authwatch.config import DetectionParams, ServingParams

__all__ = ["DetectionParams", "ServingParams"]
