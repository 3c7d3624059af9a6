"""Track which upstream fixes still need backporting to which product branches, on Spark."""

from graftwork.session import build_session
from graftwork.sources.snapshots import Snapshot

__all__ = ["Snapshot", "build_session"]
