"""The raw replica table, written by the copy jobs and streaming ingest and maintained by merge, compaction and retention."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from ticksentry import filesystem
from ticksentry.sinks.tables import StoredTable

_EXPIRED_MARKER = "_EXPIRED"


class ReplicaTable(StoredTable):
    """A table whose session partitions can expire. All metadata is stored in its directory, so it needs no catalog.

    An expired session gets a marker file and is excluded from all later reads. Its files are deleted immediately if
    this run created the replica. The library never deletes files from earlier runs; :meth:`unfreed` lists them for
    manual cleanup.
    """

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the rows for ``days`` (default: all days), excluding expired sessions."""
        expired_dirs = self.unfreed()
        return super().read(
            set(self.days() if days is None else days) - expired_dirs.keys()
            if expired_dirs
            else days
        )

    def days(self) -> list[date]:
        """List the stored sessions that haven't expired."""
        expired_dirs = self.unfreed()
        return [day for day in super().days() if day not in expired_dirs]

    def unfreed(self) -> dict[date, str]:
        """Map each expired session that hasn't been deleted to its partition directory."""
        markers = filesystem.glob_paths(
            self.spark, self.path, f"session_date=*/{_EXPIRED_MARKER}"
        )
        partition_dirs = [marker.rpartition("/")[0] for marker in markers]
        return {
            date.fromisoformat(partition_dir.rpartition("=")[2]): partition_dir
            for partition_dir in partition_dirs
        }

    def drop_sessions(self, through: date) -> list[date]:
        """Expire every session up to and including ``through`` and return the newly expired dates."""
        self.recover()
        expired_days = [day for day in self.days() if day <= through]
        for day in expired_days:
            filesystem.touch(self.spark, f"{self._folder((day,))}/{_EXPIRED_MARKER}")
            filesystem.OwnFolder.remove_if_own(self._folder((day,)))
        return expired_days
