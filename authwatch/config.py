"""Tunable constants of the detection pipeline, kept in one place."""

from __future__ import annotations

from dataclasses import dataclass, replace

KNOWN_STATUSES = ("failed", "accepted", "invalid_user", "other")


@dataclass(frozen=True)
class DetectionParams:
    """Bucketing and alerting rule.

    A failure at epoch second t falls in bucket floor(t / bucket_seconds) *
    bucket_seconds.  A window is window_buckets consecutive buckets; it alerts
    when its failures reach threshold (inclusive).
    """

    bucket_seconds: int = 30
    window_buckets: int = 10
    threshold: int = 50
    state_ttl: int = 360
    alert_ttl: int = 3600

    @property
    def window_span(self) -> int:
        """Seconds between a window's first and last bucket start."""
        return (self.window_buckets - 1) * self.bucket_seconds

    def with_(self, **changes) -> "DetectionParams":
        return replace(self, **changes)


@dataclass(frozen=True)
class ServingParams:
    """Merge of the all-time reputation with live alerts."""

    min_failed: int = 50
    limit: int | None = None
    as_of: int = 1768174200
