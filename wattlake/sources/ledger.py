"""Track which version of each daily load a job has processed."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from wattlake.sources import storage
from wattlake.sources.listing import LoadVersion


@dataclass(frozen=True)
class Ledger:
    """Processed load versions, stored one file per date so jobs on different dates never conflict."""

    spark: SparkSession
    folder: str

    def dates(self) -> list[date]:
        return list(
            map(date.fromisoformat, storage.list_child_names(self.spark, self.folder))
        )

    def note(self, versions: Mapping[date, LoadVersion]) -> None:
        for day, version in versions.items():
            storage.write_text(self.spark, f"{self.folder}/{day}", version.fingerprint)

    def changed(self, versions: Mapping[date, LoadVersion]) -> dict[date, LoadVersion]:
        """Return the versions whose fingerprint differs from the last one recorded for that date."""
        return {
            day: version
            for day, version in versions.items()
            if storage.read_text(self.spark, f"{self.folder}/{day}")
            != version.fingerprint
        }
