"""Output tables with atomic commits, whose directories contain only the current rows.

A table directory holds plain files that any reader can load. Staged writes, previous versions and the commit log are
stored alongside it, under ``_tables``. Spark writes to a staging directory; a small commit file then lists the renames
that publish the data. A failure before the commit leaves the previous version intact; after the commit, the next access
to the table completes the renames. Each table supports a single writer at a time.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.distributed.joins import null_safe_join
from tillworks.distributed.key_ranges import cluster_by_key, near_keys_of
from tillworks.sources import formats
from tillworks.sources.files import CommitLog, Location, UniqueFolder
from tillworks.sources.scratch import new_scratch_folder

# A CSV file with text columns is read by a single task, because multiline records make it unsplittable.
ROWS_PER_FILE = 5_000_000

_WHOLE_TABLE = [""]


class UnusableModelError(Exception):
    """The stored model is incomplete or of the wrong type."""


@dataclass(frozen=True)
class Commit:
    """A commit log entry. ``change`` is the directory that holds staged data, in ``new``, and receives replaced data.

    ``leaving`` and ``arriving`` list the removed and added files or partitions; "" means the whole table. ``pending``
    lists the deltas of a keyed table that have not been compacted yet.
    """

    file_format: str
    schema: dict | None
    last_batch: int | None
    change: str
    leaving: list[str]
    arriving: list[str]
    appends: int = 0
    pending: list[str] = field(default_factory=list)


class Table:
    """A file-backed table. The options apply to writes; reads use the format and schema recorded in the commit."""

    # Compact small files after this many appends.
    max_appends = 256

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.file_format = file_format
        self.rows_per_file = rows_per_file
        self._aside = self.location.beside("_tables")
        self._commits = CommitLog(self._aside / "_commits")
        self._own_change: str | None = None

    def exists(self) -> bool:
        return self._current() is not None

    def read(self) -> DataFrame:
        return self._load(self._required(), [self.location])

    def superseded_folders(self) -> list[str]:
        """List old versions and staged data left by previous or interrupted runs, for a retention policy to expire."""
        commit = self._current()
        return [
            (self._aside / name).path
            for name in self._aside.names()
            if not commit or name not in commit.pending
        ]

    def has_batch(self, batch: int | None) -> bool:
        """Return whether the micro-batch with this ID has already been committed."""
        commit = None if batch is None else self._current()
        return (
            commit is not None
            and commit.last_batch is not None
            and batch <= commit.last_batch
        )

    def replace(
        self, df: DataFrame, partition_by: str | None = None, batch: int | None = None
    ) -> "Table":
        if not self.exists() and self.location.names():
            raise FileExistsError(
                f"{self.location.path} holds files that are not a table of this library."
            )
        self._commit(df, self._write(df, partition_by), batch, _WHOLE_TABLE)
        return self

    def start_from(self, df: DataFrame, partition_by: str | None = None) -> "Table":
        """Initialize the table from ``df`` unless it already exists."""
        return self if self.exists() else self.replace(df, partition_by)

    def append(self, df: DataFrame, batch: int | None = None) -> "Table":
        """Append rows, skipping a batch that has already been committed."""
        if self.has_batch(batch):
            return self
        last_commit = self._current()
        if last_commit is None:
            return self.replace(df, batch=batch)
        if (
            last_commit.appends >= self.max_appends
            or last_commit.file_format != self.file_format
        ):
            return self.replace(self.read().unionByName(df), batch=batch)
        change_dir = self._write(df)
        self._commit(
            df,
            change_dir,
            batch,
            (change_dir / "new").names(),
            appends=last_commit.appends + 1,
        )
        return self

    def replace_partitions(
        self, df: DataFrame, partition_by: str, values: Collection[str]
    ) -> "Table":
        """Overwrite only the partitions in ``values`` with those of ``df``. The values must not need path escaping."""
        self._required()
        partitions = [f"{partition_by}={value}" for value in values]
        self._commit(df, self._write(df, partition_by), None, partitions)
        return self

    def withdraw(self) -> None:
        """Unpublish the table by treating it as a superseded version, so readers cannot mistake it for current data."""
        if self.exists():
            change_dir = UniqueFolder(self.spark, self._aside.path, "change")
            change_dir.mark("withdrawn")
            self._commit(None, change_dir, None, _WHOLE_TABLE)

    def _current(self) -> Commit | None:
        entry = self._commits.latest()
        if entry is None:
            return None
        commit = Commit(**entry)
        self._carry_out(commit)
        return commit if commit.schema else None

    def _required(self) -> Commit:
        commit = self._current()
        if commit is None:
            raise FileNotFoundError(
                f"No table has been written to {self.location.path}."
            )
        return commit

    def _load(self, commit: Commit, folders: Sequence[Location]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        df = formats.create_reader(self.spark, commit.file_format, schema).load(
            [folder.path for folder in folders]
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _write(self, df: DataFrame, partition_by: str | None = None) -> UniqueFolder:
        change_dir = UniqueFolder(self.spark, self._aside.path, "change")
        # Rebalance to avoid small files and to split partitions that are too large for one task.
        output_df = df.hint("rebalance", partition_by) if partition_by else df
        writer = formats.create_writer(output_df, self.file_format).option(
            "maxRecordsPerFile", self.rows_per_file
        )
        writer.save(f"{change_dir.path}/new", partitionBy=partition_by)
        return change_dir

    def _commit(
        self,
        df: DataFrame | None,
        change_dir: UniqueFolder,
        batch: int | None,
        entries: list[str],
        **metadata: object,
    ) -> None:
        last_commit = self._current()
        commit = Commit(
            self.file_format,
            schema=None if df is None else df.schema.jsonValue(),
            last_batch=(
                last_commit.last_batch if last_commit and batch is None else batch
            ),
            change=change_dir.name,
            leaving=[entry for entry in entries if (self.location / entry).exists()],
            arriving=[
                entry for entry in entries if (change_dir / f"new/{entry}").exists()
            ],
            **metadata,
        )
        self._commits.add(asdict(commit))
        self._carry_out(commit)
        # A long-running writer deletes a superseded version only if it wrote that entire version itself.
        owns_previous_version = (
            last_commit is not None and last_commit.change == self._own_change
        )
        self._own_change = (
            change_dir.name
            if owns_previous_version or entries == _WHOLE_TABLE
            else None
        )
        if owns_previous_version and not commit.pending:
            change_dir.remove()

    def _carry_out(self, commit: Commit) -> None:
        change_dir = self._aside / commit.change
        if change_dir.exists() and not (change_dir / "done").exists():
            for entry in sorted({*commit.leaving, *commit.arriving}):
                if entry in commit.leaving:
                    (self.location / entry).move_to(
                        change_dir / f"old-{entry}".rstrip("-")
                    )
                (change_dir / f"new/{entry}").move_to(self.location / entry)
            change_dir.mark("done")


class KeyedTable(Table):
    """A table with one row per key that supports upserts.

    ``combine`` reduces rows to one per key, and must give the same result regardless of batching or row order.
    Tables above ``rewrite_below_bytes`` use merge-on-read: changes are stored as deltas, applied by ``read``, and
    compacted at a quarter of the table size or ``max_pending`` batches. Direct file reads see them only after that.
    With ``ordered``, data is range-clustered by the first key, an integer, so that ``rows_for`` can skip most of it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        rewrite_below_bytes: int = 256 * 2**20,
        max_pending: int = 64,
        ordered: bool = False,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.combine = combine
        self.rewrite_below_bytes = rewrite_below_bytes
        self.max_pending = max_pending
        self.ordered = ordered
        self._own_pending: list[UniqueFolder] = []

    def read(self) -> DataFrame:
        base_df = super().read()
        pending_df = self._pending()
        if pending_df is None:
            return base_df
        changed_keys = pending_df.select(self.keys)
        matched_df = null_safe_join(base_df, changed_keys, self.keys, "left_semi")
        unmatched_df = null_safe_join(base_df, changed_keys, self.keys, "left_anti")
        return unmatched_df.unionByName(
            self.combine(matched_df.unionByName(pending_df))
        )

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, which is evaluated twice."""
        pruned_df = (
            near_keys_of(self._versions(), keys_df, self.keys[0])
            if self.ordered
            else self._versions()
        )
        return self.combine(
            null_safe_join(
                pruned_df, keys_df.select(self.keys).distinct(), self.keys, "left_semi"
            )
        )

    def merge(self, updates_df: DataFrame, batch: int | None = None) -> Table:
        """Upsert ``updates_df``, skipping a batch that has already been committed."""
        commit = self._current()
        if commit is None:
            return self.replace(self.combine(updates_df), batch=batch)
        if self.has_batch(batch):
            return self
        if self.location.size() < self.rewrite_below_bytes:
            return self.replace(
                self.combine(self._versions().unionByName(updates_df)), batch=batch
            )
        pending_bytes = sum((self._aside / name).size() for name in commit.pending)
        delta_df = self.combine(updates_df)
        change_dir = self._write(delta_df)
        self._commit(
            delta_df, change_dir, batch, [], pending=[*commit.pending, change_dir.name]
        )
        self._own_pending.append(change_dir)
        return (
            self.fold()
            if pending_bytes * 4 >= self.location.size()
            or len(commit.pending) >= self.max_pending
            else self
        )

    def fold(self) -> Table:
        """Compact pending deltas into the base table."""
        if self._required().pending:
            self.replace(self.read())
        while self._own_pending:
            self._own_pending.pop().remove()
        return self

    def _pending(self) -> DataFrame | None:
        commit = self._required()
        return (
            self._load(commit, [self._aside / f"{name}/new" for name in commit.pending])
            if commit.pending
            else None
        )

    def _versions(self) -> DataFrame:
        base_df = super().read()
        pending_df = self._pending()
        return base_df if pending_df is None else base_df.unionByName(pending_df)

    def _write(self, df: DataFrame, partition_by: str | None = None) -> UniqueFolder:
        return super()._write(
            cluster_by_key(df, self.keys[0]) if self.ordered else df, partition_by
        )


class SavedModel:
    """A fitted MLlib model, versioned like a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.location = Location(spark, path)
        self._commits = CommitLog(self.location / "_commits")

    def save(self, model: PipelineModel) -> "SavedModel":
        model_dir = UniqueFolder(self.location.spark, self.location.path, "model")
        model.save(model_dir.path)
        self._commits.add({"folder": model_dir.name})
        return self

    def load(self) -> PipelineModel:
        entry = self._commits.latest()
        if entry is None:
            raise FileNotFoundError(f"No model has been saved to {self.location.path}.")
        return PipelineModel.load((self.location / entry["folder"]).path)


class Outputs:
    """The output directory of a job. Defaults to a new directory in the cluster's shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else new_scratch_folder(spark, "output").path
        )

    def table(self, name: str, file_format: str = "parquet") -> Table:
        return Table(self.spark, f"{self.path}/{name}", file_format)

    def keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        ordered: bool = False,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/{name}", keys, combine, ordered=ordered
        )

    def model(self, name: str) -> SavedModel:
        return SavedModel(self.spark, f"{self.path}/{name}")

    def publish(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the named table and return a DataFrame that reads it back."""
        return self.table(name, file_format).replace(df, partition_by).read()

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def has(self, name: str) -> bool:
        """Return whether the table or its path exists, even if the data is incomplete."""
        table = self.table(name)
        return table.exists() or table.location.exists()

    def read_model(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Read a model stored as a Parquet table with ``columns``. It may have been copied from another directory."""
        model_dir = self.table(name).location
        if not (
            self.has(name) and model_dir.has("_SUCCESS") and model_dir.has("*.parquet")
        ):
            raise UnusableModelError(f"{model_dir.path} is not a complete model.")
        model_df = self.spark.read.parquet(model_dir.path)
        missing_cols = [column for column in columns if column not in model_df.columns]
        if missing_cols:
            raise UnusableModelError(
                f"{model_dir.path} is another kind of model: it lacks {', '.join(missing_cols)}."
            )
        return model_df.select(*columns)
