"""Output folder layout. Personal names and individual performance metrics are isolated in their own subfolders."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from chairside.sources.folders import join_path, unique_work_path


@dataclass(frozen=True)
class Warehouse:
    """Subfolder paths under an output root, separated so that access can be granted per folder."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Warehouse":
        """Return a warehouse rooted at ``output_dir``, defaulting to a new folder in the shared work directory."""
        return cls(output_dir or unique_work_path(spark, "outputs"))

    @property
    def raw(self) -> str:
        """Folder for typed, pseudonymized tables as ingested."""
        return join_path(self.root, "raw")

    @property
    def marts(self) -> str:
        """Folder for visit facts, retention marts and their build validation result."""
        return join_path(self.root, "marts")

    @property
    def dashboard(self) -> str:
        """Folder for the CSV tabs of the owner's dashboard. The outreach tab contains personal names."""
        return join_path(self.root, "dashboard")

    @property
    def identities(self) -> str:
        """Folder for the mapping between names and pseudonyms."""
        return join_path(self.root, "identities")

    @property
    def owner_only(self) -> str:
        """Folder for call lists with personal names and for per-stylist metrics. Never shared."""
        return join_path(self.root, "owner_only")

    @property
    def operations(self) -> str:
        """Folder for operational reports: loaded and rejected files, quarantined lines and job progress."""
        return join_path(self.root, "operations")
