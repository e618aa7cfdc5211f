"""Folder layout of the data lake."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """A data lake under `root`, which can be any path or URI accessible to the whole cluster."""

    root: str
    raw_prefix: str = "raw"

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def raw(self, entity: str) -> str:
        """Return the path to an entity's unmodified CSV exports, partitioned by load date."""
        return self.path(self.raw_prefix, entity)

    def staged(self, entity: str) -> str:
        """Return the path to an entity's standardized Parquet, partitioned by load date."""
        return self.path("staged", entity)

    @property
    def catalogs(self) -> str:
        """The path to crawled metadata for the staged tables, with one folder per database."""
        return self.path("crawls")

    def quarantine(self, name: str) -> str:
        """Return the path to quarantined lines or rows, partitioned by load date."""
        return self.path("quarantine", name)

    def curated(self, name: str) -> str:
        """Return the path to a table that a job derives from the staged zone and maintains."""
        return self.path("curated", name)

    def results(self, name: str) -> str:
        """Return the path to a report's saved results, with one folder per run."""
        return self.path("results", name)

    def temp(self, name: str) -> str:
        """Return the path for unpublished output, which is not visible to readers."""
        return self.path("temp", name)

    def progress(self, name: str) -> str:
        """Return the path to the checkpoint state used to resume a stream or backfill."""
        return self.path("progress", name)
