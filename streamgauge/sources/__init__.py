"""Source readers, snapshot files and table sinks."""

from streamgauge.sources.tables import Slices, Sources, source_scan

__all__ = ["Slices", "Sources", "source_scan"]
