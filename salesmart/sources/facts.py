"""The stored facts: a keyed table in versions, safe for loads that overlap.

Every write leaves its rows in a folder of its own, `commit=<id>`, parted by year and month. A version is
one small file that names the commits, and their months, that make up the table. A reader takes one
version and so sees each load whole or not at all; files never change once a version names them.

A load reads a version, writes its rows, and then tries to create the next version. If another load was
faster, the rows whose ids it stored are taken out and the attempt is repeated. On HDFS and local disks
creating a version is one atomic rename; an object store needs a committer that offers the same.

Stored ids are kept a second time, on their own and in hash buckets, as a table that Spark joins bucket
by bucket: looking up a delivery's ids shuffles the delivery but no stored id. The catalog entry for it
is made in the session's current database when it is needed and holds no data.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.config import FACT_COLUMNS, FACT_SCHEMA
from salesmart.operators.keys import arrival_bitmaps, by_arrival, earliest_per_key
from salesmart.sources import files

# Where a stored row came from; null for rows that no delivery brought. `corrected_from` is the arrival_seq of the
# delivered row that a correction took the values from.
ORIGIN = T.StructType(
    [
        T.StructField("loaded_from", T.StringType()),
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("corrected_from", T.LongType()),
    ]
)
_SCHEMA = T.StructType(FACT_SCHEMA.fields + ORIGIN.fields)

# Folders that are moved at the same time.
MOVERS = 16


class ConcurrentChangeError(RuntimeError):
    """Another job rewrote the same months of the fact table meanwhile."""


@dataclass(frozen=True)
class Commit:
    """One write's folder: the months of it that the table still holds, and whether those are all."""

    id: str
    run_id: str | None
    months: tuple[str, ...]
    whole: bool = True


@dataclass(frozen=True)
class Version:
    """The table at one moment. `ids` names the commits whose ids are stored."""

    number: int
    buckets: int
    commits: tuple[Commit, ...] = ()
    ids: tuple[str, ...] = ()

    def without_months(self, commits: Iterable[Commit], months: set[str]) -> tuple[Commit, ...]:
        """All commits, those given without `months`."""
        given = {c.id for c in commits}
        left = [replace(c, months=tuple(m for m in c.months if m not in months), whole=False) if c.id in given and months & {*c.months} else c for c in self.commits]
        return tuple(c for c in left if c.months)


def _origin_of(rows: DataFrame) -> list[Column]:
    return [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in ORIGIN.fields]


def rebalanced(rows: DataFrame, *by: str) -> DataFrame:
    """Rows dealt for writing by `by`: small groups share a task, large ones are split by size."""
    return rows.hint("rebalance", *[F.col(c) for c in by])


@dataclass(frozen=True)
class FactTable:
    """The versions, data and ids of the facts below `path`.

    `buckets` counts for a new table only: about one for every ten million transactions expected.
    """

    path: str
    buckets: int = 16

    @property
    def _log(self) -> str:
        return f"{self.path}_versions"

    @property
    def _ids(self) -> str:
        return f"{self.path}_ids"

    # ---- versions ------------------------------------------------------------------------

    def version(self, spark: SparkSession, number: int | None = None) -> Version:
        """The given version, or the latest one; an empty one where nothing is stored."""
        if number is None:
            found = files.matching(spark, f"{self._log}/[0-9]*.json")
            if not found:
                return Version(0, self.buckets)
            number = int(found[-1].rpartition("/")[2].removesuffix(".json"))
        if number == 0:
            return Version(0, self.buckets)
        content = json.loads(files.read_text(spark, self._version_file(number)))
        commits = tuple(Commit(c["id"], c["run_id"], tuple(c["months"]), c["whole"]) for c in content["commits"])
        return Version(number, content["buckets"], commits, tuple(content["ids"]))

    def _version_file(self, number: int) -> str:
        return f"{self._log}/{number:012}.json"

    def _publish(self, spark: SparkSession, version: Version) -> bool:
        return files.create_text(spark, self._version_file(version.number), json.dumps(asdict(version)))

    def change(self, spark: SparkSession, how: Callable[[Version], Version]) -> Version:
        """Publish what `how` makes of the latest version, again if another job was faster."""
        while True:
            latest = self.version(spark)
            following = replace(how(latest), number=latest.number + 1)
            if self._publish(spark, following):
                return following

    # ---- reading -------------------------------------------------------------------------

    def read(self, spark: SparkSession, version: Version | None = None, months: set[str] | None = None, origin: bool = False) -> DataFrame:
        """The facts of a version, of given months ('2024-01') if wanted; `origin` adds where they came from."""
        columns = [*FACT_COLUMNS, *(ORIGIN.fieldNames() if origin else [])]
        return self.read_files(spark, version or self.version(spark), months).select(*columns)

    def read_files(self, spark: SparkSession, version: Version, months: set[str] | None = None) -> DataFrame:
        """The same rows as read from their files, with all columns and Spark's file metadata."""
        paths = []
        for commit in version.commits:
            folder = f"{self.path}/commit={commit.id}"
            if commit.whole and months is None:
                paths.append(folder)
            else:
                wanted = [m for m in commit.months if months is None or m in months]
                paths += [f"{folder}/year={int(m[:-3])}/month={int(m[-2:])}" for m in wanted]
        if not paths:
            return spark.createDataFrame([], _SCHEMA)
        return spark.read.schema(_SCHEMA).option("basePath", self.path).parquet(*paths)

    def stored_ids(self, spark: SparkSession, commits: Iterable[str], buckets: int) -> DataFrame:
        """The transaction ids of some commits, laid out in buckets."""
        commits = list(commits)
        if not commits:
            return spark.createDataFrame([], "transaction_id bigint")
        name = self._id_table(spark, buckets)
        parts = " ".join(f"PARTITION (commit = '{c}')" for c in commits)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {parts}")
        return spark.table(name).where(F.col("commit").isin(commits)).select("transaction_id")

    def _id_table(self, spark: SparkSession, buckets: int) -> str:
        name = f"salesmart_ids_{hashlib.sha1(self._ids.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (transaction_id BIGINT, commit STRING) USING parquet PARTITIONED BY (commit) "
            f"CLUSTERED BY (transaction_id) SORTED BY (transaction_id) INTO {buckets} BUCKETS LOCATION '{self._ids}'"
        )
        return name

    def unstored(self, rows: DataFrame, version: Version) -> DataFrame:
        """The rows whose transaction id the version does not hold."""
        return rows.join(self.stored_ids(rows.sparkSession, version.ids, version.buckets), "transaction_id", "left_anti")

    def first_unstored(self, rows: DataFrame, version: Version, order: str = "arrival_seq") -> DataFrame:
        """Of the rows whose transaction id the version does not hold, the one with the lowest `order` for each id.

        They are chosen by their ids and `arrival_seq` alone, so that whole rows are not shuffled. `rows` are read
        several times. Where an `arrival_seq` is missing or repeated, whole rows are compared.
        """
        chosen = self.unstored(earliest_per_key(rows.select("transaction_id", *{"arrival_seq": 0, order: 0}), order=order), version)
        bitmaps = arrival_bitmaps(chosen).checkpoint()
        count = bitmaps.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("all"), F.count_if(F.col("_block").isNull()).alias("unnumbered")).first()
        found = by_arrival(rows, bitmaps)
        if not count["unnumbered"] and found.count() == count["all"]:
            return found
        return self.unstored(earliest_per_key(rows, order=order), version)

    # ---- writing -------------------------------------------------------------------------

    def write_commit(self, rows: DataFrame, run_id: str | None = None, by: tuple[str, ...] | None = ()) -> Commit:
        """Write rows to a folder of their own, which no version names yet.

        Files are sized by the data, or hold the rows with equal `by` columns each. With None, every task writes
        the rows it has, which suits rows that were read from files of their months.
        """
        name = uuid.uuid4().hex
        folder = f"{self.path}/commit={name}"
        dealt = rows if by is None else rows.repartition(*by) if by else rebalanced(rows, "year", "month")
        dealt.select(*FACT_COLUMNS, *_origin_of(rows)).write.partitionBy("year", "month").parquet(folder)
        parts = [p.rsplit("=", 2) for p in files.matching(rows.sparkSession, f"{folder}/year=*/month=*")]
        return Commit(name, run_id, tuple(sorted(f"{int(year.partition('/')[0]):04}-{int(month):02}" for _, year, month in parts)))

    def write_runs(self, rows: DataFrame, run_ids: Iterable[str]) -> tuple[Commit, ...]:
        """Write the rows of several runs at once, each run's (by `run_id`) to a folder of its own."""
        spark, name = rows.sparkSession, uuid.uuid4().hex
        runs = {f"{name}-{hashlib.sha1(r.encode()).hexdigest()}": r for r in run_ids}
        named = rows.select(*FACT_COLUMNS, *_origin_of(rows), F.concat(F.lit(f"{name}-"), F.sha1("run_id")).alias("commit"))
        draft = f"{self.path}_drafts/{name}"
        rebalanced(named, "commit", "year", "month").write.partitionBy("commit", "year", "month").parquet(draft)
        months: dict[str, list[str]] = {}
        for part in files.matching(spark, f"{draft}/commit=*/year=*/month=*"):
            _, commit, year, month = (level.partition("=")[2] for level in part.rsplit("/", 3))
            months.setdefault(commit, []).append(f"{int(year):04}-{int(month):02}")
        with ThreadPoolExecutor(MOVERS) as movers:
            list(movers.map(lambda commit: files.move(spark, f"{draft}/commit={commit}", f"{self.path}/commit={commit}"), months))
        files.delete(spark, draft)
        return tuple(Commit(c, runs[c], tuple(sorted(months[c]))) for c in sorted(months, key=runs.get))

    def _write_ids(self, spark: SparkSession, commits: tuple[Commit, ...], name: str, buckets: int) -> None:
        ids = self.read(spark, Version(0, buckets, commits)).select("transaction_id", F.lit(name).alias("commit"))
        ids.repartition(buckets, "transaction_id").write.insertInto(self._id_table(spark, buckets))

    def append(self, rows: DataFrame, base: Version | None = None, run_id: str | None = None, run_ids: Iterable[str] = ()) -> DataFrame:
        """Store rows with new ids and return them as stored, with their origin.

        `rows` must hold no id twice and none that `base` holds, the version they were compared with (the
        latest one if not given). Rows whose ids another job has stored since are left out. The rows are
        those of one run, `run_id`, or of all `run_ids`, as their own `run_id` says.
        """
        spark = rows.sparkSession
        run_ids = list(run_ids)

        def write(rows: DataFrame) -> tuple[Commit, ...]:
            written = self.write_runs(rows, run_ids) if run_ids else (self.write_commit(rows, run_id),)
            return tuple(c for c in written if c.months)

        base = base or self.version(spark)
        commits = write(rows)
        while commits:
            own = self.read(spark, Version(0, base.buckets, commits), origin=True)
            latest = self.version(spark)
            newer = [c for c in latest.ids if c not in base.ids]
            taken = self.stored_ids(spark, newer, latest.buckets)
            if newer and not own.join(taken, "transaction_id", "left_semi").isEmpty():
                rest = write(own.join(taken, "transaction_id", "left_anti"))
                for commit in commits:
                    files.delete(spark, f"{self.path}/commit={commit.id}")
                base, commits = latest, rest
                continue
            base, name = latest, commits[0].id
            if not files.exists(spark, f"{self._ids}/commit={name}"):
                self._write_ids(spark, commits, name, latest.buckets)
            if self._publish(spark, replace(latest, number=latest.number + 1, commits=(*latest.commits, *commits), ids=(*latest.ids, name))):
                return own
        return spark.createDataFrame([], _SCHEMA)

    def replace_months(self, spark: SparkSession, base: Version, months: set[str], rows: DataFrame, by: tuple[str, ...] | None = ()) -> Version:
        """Put `rows`, which hold the same ids, in the place of all facts that `base` has in `months`."""
        commit = self.write_commit(rows, by=by)
        before = [c for c in base.commits if months & {*c.months}]

        def change(latest: Version) -> Version:
            now = {c.id: c for c in latest.commits}
            if any(months & {*c.months} != months & {*(now[c.id].months if c.id in now else ())} for c in before):
                raise ConcurrentChangeError("Another job rewrote these months; read the table again and repeat the change")
            return replace(latest, commits=(*latest.without_months(before, months), commit))

        return self.change(spark, change)

    def restore(self, spark: SparkSession, version: Version, later: Version | None = None, runs: Iterable[str] = ()) -> Version:
        """Make an earlier version the latest one again, with what `runs` have added to it in a `later` one."""
        before, runs = {c.id for c in version.commits}, set(runs)
        added = tuple(c for c in later.commits if c.id not in before and c.run_id in runs) if later else ()
        if added:
            name = uuid.uuid4().hex
            self._write_ids(spark, added, name, version.buckets)
            version = replace(version, commits=(*version.commits, *added), ids=(*version.ids, name))
        return self.change(spark, lambda _: version)
