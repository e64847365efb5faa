"""Access-log analytics on Spark: ingestion, windowed metrics, spike alerts and queries, in batch and streaming."""

from logtide.settings import MetricSettings

__all__ = ["MetricSettings"]
