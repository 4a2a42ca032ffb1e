"""Game-log analytics and fair-play screening for online chess, on Apache Spark."""

from rookwatch.limits import Limits

__all__ = ["Limits"]
