"""A Parquet or JSON table that supports atomic appends and upserts, versioned by step number.

Each step writes only its changed rows to a new subfolder, then adds a commit marker to ``_commits``.
Readers ignore uncommitted subfolders, so an interrupted write has no effect. Committed steps are
skipped, so reruns are idempotent. Assumes a single writer.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.functions.dates import trunc_to_month
from chairside.operators.joins import Lookup
from chairside.operators.reshape import union_by_name
from chairside.operators.sieve import Sieve
from chairside.sources.folders import join_path, list_names, read_marker, write_marker
from chairside.sources.schemas import Schema, to_ddl

PARQUET_OPTIONS = {"compression": "zstd"}

TOMBSTONE_COLUMN = "_removed"
_STEP, _MONTH = "_step", "_month"
_FULL, _CHANGES = "full", "changes"
_FILE_NAME_COLUMN = "_metadata.file_name"

# Manifest in a step's subfolder that lists the earlier data files superseded by that step.
_RETIRED = "_retired"

# Push down an IN list for up to this many keys; above that, push down a min/max range.
_MAX_IN_LIST_KEYS = 200


class _Commit(NamedTuple):
    step: int
    is_full: bool
    folder: str


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path``, updated in numbered steps.

    Attributes:
        keys: Upsert keys. New rows replace all earlier rows with the same non-null keys. If empty, steps append.
        many_rows_per_key: Whether the single key identifies a potentially huge group of rows, such as a ticket. If so,
            upserts rewrite only the files containing their keys (copy-on-write), and reads just scan the active files.
        compact_every: Number of steps after which the table is compacted into a full snapshot to keep reads cheap.
        dated_by: Time column whose month partitions the files. Must be immutable for a given key.
        clustered_by: Key column that each snapshot file is sorted by, so key lookups can skip most pages.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: tuple[str, ...] = ()
    many_rows_per_key: bool = False
    file_format: str = "parquet"
    compact_every: int = 24
    dated_by: str | None = None
    clustered_by: str | None = None

    def next_step(self) -> int:
        """Return the latest committed step plus one, or 0 if the table has no commits."""
        return max((commit.step + 1 for commit in self._commits()), default=0)

    def has_step(self, step: int) -> bool:
        """Return whether ``step`` has been committed."""
        return any(commit.step == step for commit in self._commits())

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        months: Sequence[date] | None = None,
    ) -> DataFrame:
        """Read the current table, or its state before step ``before``.

        Args:
            matching: Distinct values of some key columns. Other rows are filtered out before versions are merged.
            months: The ``dated_by`` partitions to read, each given as the first day of the month.
        """
        predicate = F.lit(True) if months is None else F.col(_MONTH).isin(list(months))
        if matching is not None and self.clustered_by in matching.columns:
            predicate &= _build_pushdown_filter(matching, self.clustered_by)

        def load_filtered(commits: list[_Commit]) -> DataFrame:
            df = (
                self._files_in_force(commits)
                if self.many_rows_per_key
                else self._load(commits)
            ).filter(predicate)
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        commits = self._live_commits(before)
        if not self.keys or self.many_rows_per_key or len(commits) <= 1:
            df = load_filtered(commits)
        else:
            base_df = load_filtered(commits[:1])
            changes_df = load_filtered(commits[1:])
            unchanged_dfs = []
            if matching is None:
                base_df, *unchanged_dfs = Sieve.of(changes_df.select(*self.keys)).split(
                    base_df
                )
            df = union_by_name(
                [
                    self._latest_rows(base_df, changes_df, may_repeat=len(commits) > 2),
                    *unchanged_dfs,
                ]
            )
        return df.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").selectExpr(*self.schema)

    def read_step(self, step: int) -> DataFrame:
        """Read the rows that ``step`` added to an append-only table."""
        append_commits = [
            commit
            for commit in self._commits()
            if commit.step == step and not commit.is_full
        ]
        return self._load(append_commits).selectExpr(*self.schema)

    def start_from(self, df: DataFrame, step: int = 0) -> None:
        """Initialize the table with ``df`` as its first snapshot. No-op if the table already exists."""
        if not self._commits():
            self._write(df, step, _FULL)

    def replace(self, df: DataFrame, step: int | None = None) -> None:
        """Overwrite the table with ``df`` at ``step`` (default: the next one). No-op if already committed."""
        if step is None or self._is_due(step):
            self._write(df, self.next_step() if step is None else step, _FULL)

    def apply(self, step: int, df: DataFrame) -> None:
        """Append or upsert ``df`` unless ``step`` is committed. Rows with ``TOMBSTONE_COLUMN`` set delete their key."""
        if not self._is_due(step):
            return
        if self.many_rows_per_key and self._commits():
            self._replace_groups(df, step)
        else:
            self._write(df, step, _CHANGES)
        if len(self._live_commits()) > self.compact_every:
            self._write(self.read(), step, _FULL)

    def _latest_rows(
        self, base_df: DataFrame, changes_df: DataFrame, may_repeat: bool
    ) -> DataFrame:
        """Return the latest change per key, plus the unchanged rows of the large base commit."""
        unchanged_df = base_df.join(changes_df, list(self.keys), "left_anti")
        if may_repeat:
            newest_first = Window.partitionBy(*self.keys).orderBy(F.desc(_STEP))
            changes_df = (
                changes_df.withColumn("_age", F.row_number().over(newest_first))
                .filter("_age = 1")
                .drop("_age")
            )
        return changes_df.unionByName(unchanged_df)

    def _replace_groups(self, df: DataFrame, step: int) -> None:
        """Upsert by copy-on-write: scan only the key column to find affected files, then copy their unchanged rows."""
        (key,) = self.keys
        changed_keys = Lookup.computed(
            df.select(F.col(key).cast(self.schema[key])).distinct(), key
        )
        existing_df = self._files_in_force(self._live_commits())
        row_index = F.col("_metadata.row_index").alias("_row")
        candidates_df = existing_df.filter(
            _build_pushdown_filter(changed_keys.table, key)
        ).select(key, F.col(_FILE_NAME_COLUMN).alias("_file"), row_index)
        superseded_files = (
            changed_keys.sparse_join(candidates_df, "left_semi", ["_row"])
            .agg(F.collect_set("_file"))
            .first()[0]
        )
        if superseded_files:
            rewrite_df = existing_df.filter(
                F.col(_FILE_NAME_COLUMN).isin(superseded_files)
            ).select(*self.schema, TOMBSTONE_COLUMN, row_index)
            df = union_by_name(
                [
                    df,
                    changed_keys.sparse_join(rewrite_df, "left_anti", ["_row"]).drop(
                        "_row"
                    ),
                ]
            )
        self._write(df, step, _CHANGES, superseded_files)

    def _files_in_force(self, commits: list[_Commit]) -> DataFrame:
        """Read the active files of ``commits``. Files superseded by a later commit are never opened."""
        manifests = [
            read_marker(self.spark, join_path(self.path, commit.folder, _RETIRED))
            for commit in commits[1:]
        ]
        if None in manifests:
            raise ValueError(
                f"a step of {self.path} does not say which files it replaces"
            )
        df = self._load(commits)
        superseded_files = [
            name for manifest in manifests for name in manifest.splitlines()
        ]
        return (
            df.filter(~F.col(_FILE_NAME_COLUMN).isin(superseded_files))
            if superseded_files
            else df
        )

    def _is_due(self, step: int) -> bool:
        committed_steps = [commit.step for commit in self._commits()]
        if step not in committed_steps and any(
            committed_step > step for committed_step in committed_steps
        ):
            raise ValueError(
                f"step {step} comes too late: {self.path} already has a later one"
            )
        return step not in committed_steps

    def _write(
        self,
        df: DataFrame,
        step: int,
        commit_type: str,
        superseded_files: Sequence[str] | None = None,
    ) -> None:
        columns = [
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.schema.items()
        ]
        if self.keys:
            columns += [
                f"{step}L AS {_STEP}",
                (
                    TOMBSTONE_COLUMN
                    if TOMBSTONE_COLUMN in df.columns
                    else f"false AS {TOMBSTONE_COLUMN}"
                ),
            ]
        folder = f"{step:010d}-{commit_type}-{uuid.uuid4().hex[:8]}"
        typed_df = df.selectExpr(*columns)
        if self.clustered_by and commit_type == _FULL:
            typed_df = typed_df.sortWithinPartitions(self.clustered_by)
        writer = typed_df.write
        if self.dated_by:
            partitioned_df = typed_df.withColumn(
                _MONTH, trunc_to_month(self.dated_by)
            ).hint("rebalance", _MONTH)
            writer = partitioned_df.write.partitionBy(_MONTH)
        options = PARQUET_OPTIONS if self.file_format == "parquet" else {}
        writer.format(self.file_format).options(**options).save(
            join_path(self.path, folder)
        )
        if superseded_files is not None:
            write_marker(
                self.spark,
                join_path(self.path, folder, _RETIRED),
                "\n".join(superseded_files),
            )
        write_marker(self.spark, join_path(self.path, "_commits", folder))

    def _load(self, commits: list[_Commit]) -> DataFrame:
        schema = {
            **self.schema,
            _STEP: "bigint",
            TOMBSTONE_COLUMN: "boolean",
            _MONTH: "date",
        }
        if not commits:
            null_columns = [
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in schema.items()
            ]
            return self.spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")
        folders = [join_path(self.path, commit.folder) for commit in commits]
        reader = self.spark.read.format(self.file_format).schema(to_ddl(schema))
        return (
            union_by_name(map(reader.load, folders))
            if self.dated_by
            else reader.load(folders)
        )

    def _commits(self) -> list[_Commit]:
        folders = list_names(self.spark, join_path(self.path, "_commits"))
        return sorted(
            _Commit(int(folder.split("-")[0]), f"-{_FULL}-" in folder, folder)
            for folder in folders
        )

    def _live_commits(self, before: int | None = None) -> list[_Commit]:
        """Return the latest full snapshot, if any, and all subsequent commits."""
        commits = [
            commit
            for commit in self._commits()
            if before is None or commit.step < before
        ]
        start = max(
            (index for index, commit in enumerate(commits) if commit.is_full), default=0
        )
        return commits[start:]


def get_months_within(
    df: DataFrame, timestamp_col: Column, days: int = 0
) -> list[date]:
    """Return the months within ``days`` days of any ``timestamp_col`` value. ``days`` must not exceed 28."""
    month_cols = [
        trunc_to_month(F.date_add(F.to_date(timestamp_col), offset))
        for offset in {-days, 0, days}
    ]
    return (
        df.select(F.explode(F.array(*month_cols)).alias("month"))
        .agg(F.collect_set("month"))
        .first()[0]
    )


def _build_pushdown_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate that covers all the keys and can be checked against Parquet statistics for data skipping."""
    min_key, max_key, n_keys = keys_df.agg(
        F.min(column), F.max(column), F.count(column)
    ).first()
    if n_keys > _MAX_IN_LIST_KEYS:
        return F.col(column).between(min_key, max_key)
    return F.col(column).isin(
        [row[column] for row in keys_df.dropna(subset=column).collect()]
    )
