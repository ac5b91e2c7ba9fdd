"""Merge late, duplicate and out-of-order booking updates into the stored appointments.

Each update carries the full appointment record, and the latest version wins. Deletes are stored as tombstones
and filtered out at read time, so a late-arriving older update cannot restore a deleted appointment.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.functions.bookings import DELETED, has_status
from chairside.sources.folders import join_path
from chairside.sources.schemas import APPOINTMENT_SCHEMA
from chairside.sources.stored import StoredTable

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


class AppointmentStore:
    """Stores the latest version of each appointment, with the ``update_id`` and ``action`` that produced it."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = {**APPOINTMENT_SCHEMA, "update_id": "bigint", "action": "string"}
        path = join_path(base_dir, "appointments")
        self.versions = StoredTable(
            spark, path, schema, ("appointment_id",), clustered_by="appointment_id"
        )

    def start_from(self, appointments: DataFrame) -> None:
        """Bootstrap the store from the last loaded appointments, unless it is already initialized."""
        self.versions.start_from(
            appointments.withColumns({"update_id": F.lit(None), "action": F.lit(KEPT)})
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert the updates that are newer than the stored versions. The merge is idempotent."""
        step = self.versions.next_step()
        self.versions.apply(step, self.winners(updates, step))

    def winners(self, updates: DataFrame, step: int) -> DataFrame:
        """Return each appointment's latest update if it is newer than the version stored before ``step``.

        The ``replaced`` column holds that stored version. Versions are ordered by ``updated_at``, then
        ``update_id``. Bootstrapped rows have a null ``update_id``, and nulls sort first, so they lose ties.
        """
        version = F.struct("updated_at", "update_id")
        latest_updates = (
            updates.groupBy("appointment_id")
            .agg(
                F.max_by(
                    F.struct(*updates.drop("appointment_id").columns), version
                ).alias("update")
            )
            .select("appointment_id", "update.*")
        )
        affected = self.versions.read(
            before=step, matching=updates.select("appointment_id").distinct()
        )
        stored = affected.select(
            "appointment_id",
            version.alias("stored_version"),
            F.struct("*").alias("replaced"),
        )
        is_new = F.col("stored_version").isNull()
        action = F.when(
            is_new | (F.col("replaced.action") == INSERTED), INSERTED
        ).otherwise(UPDATED)
        upserts = latest_updates.join(stored, "appointment_id", "left").filter(
            is_new | (version > F.col("stored_version"))
        )
        return upserts.withColumn("action", action).drop("stored_version")

    def read(self) -> DataFrame:
        """Return non-deleted appointments, each marked ``kept``, ``updated`` or ``inserted`` since the initial load."""
        return self.versions.read().filter(~has_status(DELETED)).drop("update_id")
