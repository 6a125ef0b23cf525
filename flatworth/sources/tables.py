"""Versioned tables. Each commit lists its *parts*: the data files or directories from that or earlier versions.

The table types differ in which earlier parts a commit retains.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatworth.sources.filesystem import Folder
from flatworth.sources.folders import TASK_COMMIT_OPTIONS, percent_decode
from flatworth.sources.frames import create_small_df
from flatworth.sources.versions import Commit, VersionLog, version_number

DataFrameCheck = Callable[[DataFrame], None]

# Number of same-generation parts that an append table compacts into one part of the next generation.
_COMPACTION_THRESHOLD = 8

# Placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")

# UTF-8 CSV with a header row. All values round-trip, except that empty strings are read back as null.
CSV_WITH_HEADER = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # The parser allocates a buffer per file, and the 1 MB default is far larger than a snapshot.
        "inputBufferSize": "16384",
    },
)


class VersionedTable:
    """A table that is fully overwritten by each commit.

    ``base`` points to existing files, such as a database export, that provide the data until the first
    commit. They are read in place, so bootstrapping from a large table requires no copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
        base: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self.partition_by = tuple(partition_by)
        self.versions = VersionLog(spark, path)
        self._base = [base] if base else []

    def exists(self) -> bool:
        return bool(self._base or self.versions.latest())

    def create_if_absent(self) -> None:
        if not self.exists():
            self.commit(create_small_df(self.spark, self.schema))

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest version, or the one preceding the commit tagged ``before``. A missing table reads as empty."""
        commit = self.versions.latest(before)
        return self._load_parts(_parts(commit)) if commit else self._load(self._base)

    def note(self) -> Mapping[str, Any]:
        """Return the latest commit's user metadata, such as the writer's read offset in another table."""
        return self.versions.latest().details.get("note", {})

    def commit(
        self,
        df: DataFrame,
        tag: str | None = None,
        check: DataFrameCheck | None = None,
        **note: Any,
    ) -> None:
        """Commit ``df``. ``check`` validates the written data before readers can see it, and may raise to abort."""
        self._commit(df, self._arrange, tag, check, note)

    def update(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        tag: str | None = None,
        check: DataFrameCheck | None = None,
        **note: Any,
    ) -> None:
        """Rewrite stored rows with ``transform``, which receives a superset of the rows matching ``keys_df``."""
        self.commit(transform(self.read_near(keys_df)), tag, check, **note)

    def read_near(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Read a superset of the rows matching ``keys_df``. Only tables laid out by key avoid a full scan."""
        return self.read(before)

    def read_since(self, version: int) -> DataFrame:
        """Read the rows written after ``version``, or all rows if it is 0."""
        parts = _parts(self.versions.latest())
        return (
            self._load_parts([part for part in parts if version_number(part) > version])
            if version
            else self.read()
        )

    def superseded(self) -> list[str]:
        """List version directories that a retention policy may delete. The previous commit is retained for recovery."""
        latest = self.versions.latest()
        parts = [*_parts(latest), *_parts(self.versions.read(latest.previous))]
        retained_versions = {
            latest.number,
            latest.previous,
            *map(version_number, parts),
        }
        return [
            self.versions.folder(version).path
            for version in self.versions.committed()
            if version not in retained_versions
        ]

    def _commit(
        self,
        df: DataFrame,
        build_manifest: Callable[[Folder], dict],
        tag: str | None,
        check: DataFrameCheck | None,
        note: dict,
    ) -> None:
        def write_version(path: str) -> dict:
            data_path = self._write(df, path)
            if check:
                check(self._load([data_path]))
            table_metadata = {
                "schema": self.schema.jsonValue(),
                "file_format": asdict(self.file_format),
            }
            return {
                **table_metadata,
                "partition_by": self.partition_by,
                "note": note,
                **build_manifest(Folder(self.spark, path)),
            }

        self.versions.commit(write_version, tag)

    def _write(self, df: DataFrame, output_dir: str) -> str:
        """Write ``df`` under a new version's directory and return the data path."""
        writer = df.select(*self.schema.names).write.options(**TASK_COMMIT_OPTIONS)
        writer.save(
            output_dir,
            self.file_format.name,
            partitionBy=list(self.partition_by),
            **self.file_format.options,
        )
        return output_dir

    def _arrange(self, version_dir: Folder) -> dict:
        """Build the manifest for a newly written version: its ``parts`` and any metadata specific to the table type."""
        return {"parts": [version_dir.name]}

    def _load_parts(self, parts: Sequence[str]) -> DataFrame:
        return self._load([(self.versions.root / part).path for part in parts])

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, self.schema)
        data_schema = StructType(
            [column for column in self.schema if column.name not in self.partition_by]
        )
        # Partition discovery supports only one root. Parsing values from the paths allows one scan across versions.
        options = {
            **self.file_format.options,
            "recursiveFileLookup": bool(self.partition_by),
        }
        df = self.spark.read.load(paths, self.file_format.name, data_schema, **options)
        partition_values = {
            name: _extract_partition_value(name).cast(self.schema[name].dataType)
            for name in self.partition_by
        }
        return df.withColumns(partition_values).select(*self.schema.names)


def _parts(commit: Commit) -> list[str]:
    return commit.details.get("parts", [])


def _extract_partition_value(name: str) -> Column:
    """Parse a partition value from the file path. It is escaped twice: in the directory name and again in the URI."""
    escaped = F.substring_index(
        F.substring_index("_metadata.file_path", f"/{name}=", -1), "/", 1
    )
    decoded = percent_decode(percent_decode(escaped))
    return F.when(escaped.contains("%"), decoded).when(
        escaped != NULL_PARTITION, escaped
    )


class AppendTable(VersionedTable):
    """An append-only table.

    When a generation reaches eight parts, the commit compacts them, sorted by the first column. A million
    commits therefore leave fewer than fifty parts, and filters on that column can skip most rows.
    """

    def read_commit(self, tag: str) -> DataFrame:
        """Read the rows appended by the recent commit tagged ``tag``."""
        return self._load(
            [(self.versions.folder(self.versions.latest().tags[tag]) / "added").path]
        )

    def _write(self, df: DataFrame, output_dir: str) -> str:
        return super()._write(df, f"{output_dir}/added")

    def _arrange(self, version_dir: Folder) -> dict:
        latest = self.versions.latest()
        parts = [*_parts(latest), f"{version_dir.name}/added"]
        generations = [*latest.details.get("generations", []), 0]
        while (
            generations[-_COMPACTION_THRESHOLD:]
            == generations[-1:] * _COMPACTION_THRESHOLD
        ):
            generations[-_COMPACTION_THRESHOLD:] = [generations[-1] + 1]
        if (n_retained := len(generations) - 1) < len(parts) - 1:
            super()._write(
                self._load_parts(parts[n_retained:]).orderBy(self.schema.names[0]),
                (version_dir / "merged").path,
            )
            parts[n_retained:] = [f"{version_dir.name}/merged"]
        return {"parts": parts, "generations": generations}


class PartitionedTable(VersionedTable):
    """A table with dynamic partition overwrite: each commit replaces only the partitions that it writes."""

    def _arrange(
        self,
        version_dir: Folder,
        is_appended_to: Callable[[str], bool] = lambda _: False,
    ) -> dict:
        """Build the manifest, retaining earlier parts whose partition was not written or that match ``is_appended_to``."""
        written_partitions = set(
            version_dir.glob("/".join(f"{name}=*" for name in self.partition_by))
        )
        previous_parts = _parts(self.versions.latest())
        retained_parts = [
            part
            for part in previous_parts
            if part.partition("/")[2] not in written_partitions or is_appended_to(part)
        ]
        return {
            "parts": [
                *retained_parts,
                *(
                    f"{version_dir.name}/{partition}"
                    for partition in sorted(written_partitions)
                ),
            ]
        }


def write_table(
    df: DataFrame, path: str, file_format: FileFormat = PARQUET, **note: Any
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema, file_format)
    table.commit(df, **note)
    return table.read()


def read_commit_metadata(spark: SparkSession, path: str) -> Mapping[str, Any]:
    """Return the user metadata from the latest commit of the table at ``path``."""
    return VersionLog(spark, path).latest().details["note"]


def is_table(spark: SparkSession, path: str) -> bool:
    return bool(VersionLog(spark, path).latest())


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of any type of table at ``path``, falling back to plain Parquet files."""
    table_metadata = VersionLog(spark, path).latest().details
    if not table_metadata:
        return spark.read.parquet(path)
    schema = StructType.fromJson(table_metadata["schema"])
    file_format = FileFormat(**table_metadata["file_format"])
    return VersionedTable(
        spark, path, schema, file_format, table_metadata["partition_by"]
    ).read()
