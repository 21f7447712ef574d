"""Versioned output tables that use commit markers so readers never see partial writes.

Each write attempt produces Parquet files prefixed with the attempt's name. It is committed only
once an empty marker file with that name exists, so no atomic rename is required. Earlier versions
stay readable if a job stops at any point, and retrying a micro-batch is idempotent.

Stale files are cleared from the table directory, so plain Parquet readers also get correct
results. Stale files from the current run are deleted, and those from earlier runs are archived in
`_replaced`. No other files are modified.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, regexp_extract, substring_index
from pyspark.sql.types import StructType

from floodgauge.sources.files import Location
from floodgauge.sources.workspace import resolve_job_folder, create_local_dataframe

_WHOLE, _ADDED = "whole", "added"
_ATTEMPT_NAME = re.compile(rf"v(\d+)-({_WHOLE}|{_ADDED})-([0-9a-f]{{32}})")

Metadata = Mapping[str, object]


class Attempt(NamedTuple):
    version: int
    kind: str
    token: str

    @classmethod
    def behind(cls, file_name: str) -> "Attempt | None":
        match = _ATTEMPT_NAME.match(file_name)
        return cls(int(match[1]), match[2], match[3]) if match else None

    def __str__(self) -> str:
        return f"v{self.version}-{self.kind}-{self.token}"


class VersionedTable:
    """A Parquet table consisting of the latest full snapshot and any later incremental versions.

    If a key is set, appends act as upserts and are merged on read. Writes never read existing rows.
    Concurrent writers are not supported.
    """

    def __init__(self, folder: Location, key: Sequence[str] = ()):
        self.folder = folder
        self.key = list(key)
        self._markers = folder / "_commits"
        self._notes = folder / "_notes"
        self._own: set[Attempt] = set()
        self._may_have_strays = True

    def versions(self) -> list[int]:
        return [commit.version for commit in self._commits()]

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def note(self, name: str) -> object:
        """Return the latest commit's metadata value for `name`, or None if there is none."""
        commits = self._commits()
        return self._notes_of(commits[-1]).get(name) if commits else None

    def inputs(self) -> list[str]:
        """Return the input names committed by `add_inputs`."""
        return [
            name
            for commit in self._current()
            for name in self._notes_of(commit).get("inputs", [])
        ]

    def read(self, before: int | None = None) -> DataFrame:
        commits = self._current(before)
        if not commits:
            raise FileNotFoundError(f"no complete version in {self.folder}")
        metadata = self._notes_of(commits[-1])
        reader = self.folder.spark.read.schema(StructType.fromJson(metadata["schema"]))
        if len(commits) == 1:
            return reader.parquet(f"{self.folder.as_pattern()}/{commits[0]}-*")
        attempt_name = substring_index("_metadata.file_name", "-", len(Attempt._fields))
        df = reader.parquet(f"{self.folder.as_pattern()}/v*-{{{_WHOLE},{_ADDED}}}-*")
        df = df.filter(attempt_name.isin(list(map(str, commits))))
        if not metadata["key"]:
            return df
        version = regexp_extract("_metadata.file_name", r"^v(\d+)", 1).cast("bigint")
        row_number = F.row_number().over(
            Window.partitionBy(metadata["key"]).orderBy(desc("version"))
        )
        ranked_df = df.withColumn("version", version).withColumn("age", row_number)
        return ranked_df.filter("age = 1").drop("version", "age")

    def read_or_empty(
        self, schema: StructType | str, before: int | None = None
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame if there is no committed version."""
        if self._current(before):
            return self.read(before)
        return create_local_dataframe(self.folder.spark, [], schema)

    def append(
        self, df: DataFrame, version: int, metadata: Metadata | None = None
    ) -> None:
        """Commit `df` as a version, unless it already exists or has neither rows nor metadata."""
        self._commit(df, version, _ADDED, metadata)

    def replace(
        self,
        df: DataFrame,
        version: int,
        metadata: Metadata | None = None,
        keep_previous: bool = False,
    ) -> None:
        """Overwrite the table with `df`.

        A batch that read the previous version must set `keep_previous` so that it can be retried.
        """
        previous_commits = self._current(before=version) if keep_previous else []
        self._commit(df, version, _WHOLE, metadata)
        self._retire_all_but({*previous_commits, *self._current()})

    def add_inputs(
        self, names: Iterable[str], load_inputs: Callable[[list[str]], DataFrame]
    ) -> bool:
        """Append the inputs that have not been ingested yet. Return False if there are none."""
        new_inputs = sorted(set(names).difference(self.inputs()))
        if new_inputs:
            self.append(
                load_inputs(new_inputs), self.next_version(), {"inputs": new_inputs}
            )
        return bool(new_inputs)

    def compact(self) -> None:
        """Rewrite the current rows as a single snapshot, reusing the latest version number."""
        if len(self._current()) > 1:
            self._write_version(
                self.read(), self.versions()[-1], _WHOLE, {"inputs": self.inputs()}
            )
            self._retire_all_but(set(self._current()))

    def write_attempt(self, df: DataFrame, version: int, kind: str = _ADDED) -> Attempt:
        """Write the data files, which stay invisible to table readers until committed."""
        attempt = Attempt(version, kind, uuid.uuid4().hex)
        self._own.add(attempt)
        self._may_have_strays = True
        options = {
            "mapreduce.output.basename": str(attempt),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        df.write.mode("append").options(**options).parquet(str(self.folder))
        return attempt

    def _commit(
        self, df: DataFrame, version: int, kind: str, metadata: Metadata | None
    ) -> None:
        # Only the first commit after startup or a failure can find output from an interrupted run.
        if self._may_have_strays and version in self.versions():
            # A retried micro-batch must still be fully evaluated, or its state isn't saved.
            df.write.format("noop").mode("append").save()
        else:
            self._write_version(df, version, kind, metadata)

    def _write_version(
        self, df: DataFrame, version: int, kind: str, metadata: Metadata | None
    ) -> None:
        is_recovering = self._may_have_strays
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        attempt = self.write_attempt(observed_df, version, kind)
        if is_recovering:
            self._retire_all_but({attempt, *self._commits()})
        if kind == _WHOLE or metadata or observation.get["rows"]:
            commit_metadata = {
                **(metadata or {}),
                "key": self.key,
                "schema": df.schema.jsonValue(),
            }
            (self._notes / f"{attempt}.json").write_text(json.dumps(commit_metadata))
            (self._markers / str(attempt)).write_text("")
        else:
            for empty_file in self.folder.glob(f"{attempt}-*"):
                empty_file.remove()
            self._own.remove(attempt)
        self._may_have_strays = False

    def _retire_all_but(self, retained_attempts: set[Attempt]) -> None:
        archive_folder = self.folder / "_replaced"
        for folder in (self._markers, self._notes, self.folder):
            for name in folder.names("v*"):
                attempt = Attempt.behind(name)
                if attempt is None or attempt in retained_attempts:
                    continue
                if attempt in self._own:
                    (folder / name).remove()
                else:
                    archive_folder.make_folder()
                    (folder / name).move_to(archive_folder / name)
        self._own &= retained_attempts

    def _commits(self) -> list[Attempt]:
        return sorted(filter(None, map(Attempt.behind, self._markers.names("v*"))))

    def _current(self, before: int | None = None) -> list[Attempt]:
        commits = [
            commit
            for commit in self._commits()
            if before is None or commit.version < before
        ]
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == _WHOLE
        ]
        return commits[max(snapshot_indices, default=0) :]

    def _notes_of(self, commit: Attempt) -> dict:
        return json.loads((self._notes / f"{commit}.json").read_text())


def publish(df: DataFrame, job_name: str, output_dir: str | None = None) -> DataFrame:
    """Overwrite a job's output table with `df` and return the committed result."""
    table = VersionedTable(resolve_job_folder(df.sparkSession, job_name, output_dir))
    table.replace(df, table.next_version())
    return table.read()


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed rows of a table written by a batch or streaming job."""
    return VersionedTable(Location(spark, folder)).read()
