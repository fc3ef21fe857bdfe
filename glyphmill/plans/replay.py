"""Cutoff timestamp that replay jobs use to split the input into initial and incremental loads."""

from datetime import UTC, datetime

DEFAULT_CUTOFF = datetime(2025, 3, 16, tzinfo=UTC)
