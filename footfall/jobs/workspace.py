"""Directory layout for job outputs."""

from __future__ import annotations


class Workspace:
    """Output paths under a common root directory."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.graph = f"{self.root}/graph"
        self.pairs = f"{self.root}/pairs"
        self.walks = f"{self.root}/walks"
        self.vectors = f"{self.root}/vectors"
        self.metrics = f"{self.root}/metrics"
        self.centroids = f"{self.root}/centroids"
        self.cells = f"{self.root}/cells"
        self.index = f"{self.root}/index"

    def quarantine(self, source: str) -> str:
        """Return the quarantine path for records rejected from `source`."""
        return f"{self.root}/quarantine/{source}"
