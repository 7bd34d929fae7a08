"""millwatch: machine availability analytics on Spark.

Sensor readings go from a source extract to a date-partitioned bronze copy,
then to a silver layer that marks each reading running or stopped and flags
collection gaps, then to per-machine availability (gold) and the reads an
operations dashboard needs.  Every operator is a function from DataFrame to
DataFrame built from Spark's own operators.
"""

from millwatch.model import DEFAULT_THRESHOLDS, Thresholds

__all__ = ["DEFAULT_THRESHOLDS", "Thresholds"]
