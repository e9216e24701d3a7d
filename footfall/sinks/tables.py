"""Parquet tables with atomic commits.

Data is written to a hidden staging directory and committed by renaming it. Readers never see
partial writes, and no files are overwritten. Each table supports one writer at a time and requires
a file system with atomic directory renames.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.files import Location
from footfall.operators.frames import empty_frame
from footfall.settings import RETENTION_S
from footfall.sinks.retention import RetentionPolicy

MANIFEST_FILE = "_loads.txt"


class StagedTable:
    """Base class for staged-write tables. ``retention_s`` defaults to ``RETENTION_S``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        retention_s: float | None = None,
    ) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)
        retention_s = RETENTION_S.get(spark) if retention_s is None else retention_s
        self._retention = RetentionPolicy(self._root, retention_s)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return empty_frame(self._spark, self._schema)

    def _write(self, df: DataFrame, folder: str, manifest: str = "") -> None:
        staging_dir = self._root / f"_staging-{uuid.uuid4().hex}"
        df.select(self._schema.names).write.partitionBy(self._partition_by).parquet(
            staging_dir.path
        )
        if manifest:
            (staging_dir / MANIFEST_FILE).write_text(manifest)
        staging_dir.rename(self._root / folder)
        self._retention.wrote(folder)

    def _read(self, *folders: str) -> DataFrame:
        if not folders:
            return self.no_rows()
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._root.path
        )
        paths = [f"{self._root.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(self._schema.names)

    def _note(self, folder: str) -> str:
        manifest_file = self._root / folder / MANIFEST_FILE
        return manifest_file.read_text() if manifest_file.exists() else ""


class AppendTable(StagedTable):
    """An append-only table of loads in ``load=<name>`` directories. Appends are idempotent."""

    def exists(self) -> bool:
        return self._root.exists()

    def has(self, load: str | int) -> bool:
        return (self._root / self._folder(load)).exists()

    def loads(self) -> list[str]:
        """Return the sorted names of all committed loads."""
        matches = (re.fullmatch(r"load=(.+)", name) for name in self._root.names())
        return sorted(match[1] for match in matches if match)

    def append(self, df: DataFrame, load: str | int) -> None:
        if not self.has(load):
            self._write(df, self._folder(load))

    def read(self, load: str | int | None = None) -> DataFrame:
        """Read the given load, or all loads by default."""
        return self._read(*map(self._folder, self.loads() if load is None else [load]))

    def _folder(self, load: str | int) -> str:
        return f"load={checked_load_name(load)}"


class VersionedTable(StagedTable):
    """A table that commits each write to a numbered ``version=<n>`` directory."""

    def version(self) -> int | None:
        """Return the current version, or ``None`` if nothing has been published."""
        matches = (re.fullmatch(r"version=(\d+)", name) for name in self._root.names())
        return max((int(match[1]) for match in matches if match), default=None)


class SnapshotTable(VersionedTable):
    """A table that stores a full snapshot per version. The highest version is current."""

    def has(self, version: int) -> bool:
        return (self._root / f"version={version}").exists()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the current version by default."""
        version = self.version() if version is None else version
        return self.no_rows() if version is None else self._read(f"version={version}")

    def loads(self) -> list[str]:
        """Return the load names in the current version's manifest."""
        return self._note(f"version={self.version()}").split()

    def publish(self, df: DataFrame, loads: Sequence[str] = ()) -> None:
        """Commit ``df`` as the next version, with a manifest of the loads it includes."""
        manifest = "\n".join(map(checked_load_name, loads))
        current_version = self.version()
        self._write(
            df,
            f"version={0 if current_version is None else current_version + 1}",
            manifest,
        )
        self._retention.replaced([f"version={current_version}"])


def checked_load_name(load: str | int) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", str(load)):
        raise ValueError(
            f"a load name consists of letters, digits, '_', '.' and '-': {load!r}"
        )
    return str(load)
