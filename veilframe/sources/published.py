"""Tables that are published in whole steps, with a log of commits.

A table is a folder.  Rows are written into new subfolders with Spark's file
committer and belong to the table once a commit names their folder.  Commits
are small JSON files, ``_commits/<number>.json``, and each holds the table's
whole state: its schema, the folders it consists of and its progress marks.
A reader needs the newest alone.

A commit's file can be created only once, so commits have one order, whatever
the writers' clocks say.  Who comes second looks at the new state and tries
again with the next number.  A failed job leaves no commit and changes nothing; an
append whose batch is already committed is skipped; rows appended while a
table is compacted stay.  Files of earlier states are kept for readers that
still use them, and are left to the operator to remove.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilframe.operators.serial import with_serial
from veilframe.session import stored, working_tables


class ConflictError(RuntimeError):
    """Rows that a commit was to replace had been replaced by another one."""


@dataclass(frozen=True)
class Folder:
    """Rows of a table: where they lie, how many, the batch they came with and the part of the table they make up."""

    path: str
    rows: int
    batch: str | None = None
    part: str | None = None


@dataclass(frozen=True)
class State:
    number: int = 0
    schema: str = ""
    folders: tuple[Folder, ...] = ()
    progress: dict[str, str] = field(default_factory=dict)


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _commit_path(target: str, number: int) -> str:
    return f"{target.rstrip('/')}/_commits/{number:020d}.json"


def _read(spark: SparkSession, path: str) -> dict:
    """A commit's content; one that is just being written is waited for."""
    for _ in range(100):
        fs, file = _file_system(spark, path)
        stream = fs.open(file)
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        if text.endswith("\n"):
            return json.loads(text)
        time.sleep(0.1)
    raise OSError(f"incomplete commit {path}")


def state(spark: SparkSession, target: str) -> State:
    """The table's newest state; its number is 0 if there is no table."""
    fs, folder = _file_system(spark, f"{target.rstrip('/')}/_commits")
    if not fs.exists(folder):
        return State()
    number = max((int(s.getPath().getName().removesuffix(".json")) for s in fs.listStatus(folder)), default=0)
    if not number:
        return State()
    found = _read(spark, _commit_path(target, number))
    return State(number, found["schema"], tuple(Folder(**f) for f in found["folders"]), found["progress"])


def _commit(spark: SparkSession, target: str, change: Callable[[State], State | None]) -> bool:
    """Apply ``change`` to the newest state; False if it returns None, for nothing to do."""
    while True:
        before = state(spark, target)
        after = change(before)
        if after is None:
            return False
        fs, file = _file_system(spark, _commit_path(target, before.number + 1))
        content = asdict(after) | {"number": before.number + 1}
        try:
            stream = fs.create(file, False)
        except Py4JJavaError as error:
            if "AlreadyExists" in error.java_exception.getClass().getName():
                continue
            raise
        stream.write(bytearray(json.dumps(content, ensure_ascii=False) + "\n", "utf-8"))
        stream.close()
        return True


def exists(spark: SparkSession, target: str) -> bool:
    return state(spark, target).number > 0


def read_published(spark: SparkSession, target: str, parts: list[str] | None = None) -> DataFrame:
    """Current rows of a table, or of the parts named; a name that ends in a hyphen stands for all that begin with it."""
    return read_state(spark, target, state(spark, target), parts)


def read_state(spark: SparkSession, target: str, found: State, parts: list[str] | None = None) -> DataFrame:
    """The rows that a table had in an earlier state."""
    if not found.number:
        raise FileNotFoundError(f"no published table at {target}")
    schema = T.StructType.fromJson(json.loads(found.schema))
    wanted = lambda f: parts is None or f.part in parts or f"{(f.part or '').split('-')[0]}-" in parts
    paths = [f"{target.rstrip('/')}/{f.path}" for f in found.folders if f.path and wanted(f)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def committed_batches(spark: SparkSession, target: str) -> set[str]:
    return {f.batch for f in state(spark, target).folders if f.batch}


def _write(df: DataFrame, target: str, batch: str | None = None, max_records_per_file: int | None = None) -> Folder:
    """Write the rows into a new folder of the table; they are counted as they are written."""
    path, counted = f"rows-{uuid.uuid4().hex}", Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = df.observe(counted, F.count(F.lit(1)).alias("rows")).write
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(f"{target.rstrip('/')}/{path}")
    return Folder(path, int(counted.get["rows"]), batch)


def publish(df: DataFrame, target: str, batch: str | None = None) -> int:
    """Replace the table's contents with ``df``, whole or not at all; returns rows written."""
    new = _write(df, target, batch)
    _commit(df.sparkSession, target, lambda s: replace(s, schema=df.schema.json(), folders=(new,)))
    return new.rows


def create_if_absent(df: DataFrame, target: str) -> bool:
    """Create an empty table with ``df``'s schema when none exists; True if created."""
    return _commit(df.sparkSession, target, lambda s: None if s.number else replace(s, schema=df.schema.json()))


def append(df: DataFrame, target: str, batch_id: str, batch_size: int | None = None) -> int:
    """Append ``df`` once under ``batch_id``; a batch already committed is skipped.

    ``batch_size`` bounds the rows of each written file.
    """
    spark = df.sparkSession
    if batch_size is not None and batch_size <= 0:
        raise ValueError("batch size must be positive")
    if batch_id in committed_batches(spark, target):
        return 0
    new = _write(df, target, batch_id, batch_size)

    def add(s: State) -> State | None:
        if any(f.batch == batch_id for f in s.folders):
            return None
        return replace(s, schema=s.schema or df.schema.json(), folders=(*s.folders, new))

    return new.rows if _commit(spark, target, add) else 0


def append_batches(df: DataFrame, target: str, load: str, order: list[str], batch_size: int, reload: bool = False) -> int:
    """Append ``df`` in batches of at most ``batch_size`` rows, each with its own commit; returns the rows added.

    Rows are dealt to batches in the order of the columns ``order``, which must
    tell them apart.  Running the same ``load`` again, after a failure or for
    no reason, goes on after its last committed batch.  With ``reload`` the
    first batch replaces what the table held before.
    """
    if batch_size <= 0:
        raise ValueError("batch size must be positive")
    spark, added = df.sparkSession, 0
    with working_tables(spark):
        rows = stored(with_serial(df, order, "__serial"), "numbered-rows")
        total = rows.count()
        done = committed_batches(spark, target)
        for number, start in enumerate(range(0, max(total, 1), batch_size)):
            batch = f"{load}-{number}"
            if batch not in done:
                part = rows.where(F.col("__serial").between(start + 1, start + batch_size)).drop("__serial")
                added += publish(part, target, batch) if reload and not number else append(part, target, batch)
    return added


def compact(spark: SparkSession, target: str, change: Callable[[DataFrame], DataFrame]) -> int:
    """Replace the rows that the table holds now by ``change`` of them, in one step; returns rows written.

    Rows appended meanwhile stay beside the result, and batches that were
    compacted still count as committed.  If another writer replaced the rows
    first, nothing changes and a ConflictError is raised.
    """
    base = state(spark, target)
    new = _write(change(read_state(spark, target, base)), target)
    old = {f.path for f in base.folders}
    # Folders without rows keep the names of the batches; they are never read.
    names = tuple(replace(f, path="", rows=0) for f in base.folders if f.batch)

    def swap(s: State) -> State:
        if not old <= {f.path for f in s.folders} | {""}:
            raise ConflictError(f"{target} was replaced while it was compacted")
        return replace(s, folders=(new, *names, *(f for f in s.folders if f.path not in old | {""})))

    _commit(spark, target, swap)
    return new.rows


def replace_parts(df: DataFrame, target: str, part: str, touched: set[str], progress: dict[str, datetime] | None = None) -> int:
    """Put ``df`` in place of the parts named in ``touched``; all other parts keep their files.

    Column ``part`` names each row's part, which must be among ``touched``; it
    is not stored.  Progress marks are committed together with the rows.
    """
    spark, path = df.sparkSession, f"rows-{uuid.uuid4().hex}"
    kept = df.drop(part)
    df.repartition(part).write.partitionBy(part).parquet(f"{target.rstrip('/')}/{path}")
    sizes = []
    if touched:
        written = spark.read.schema(df.schema).parquet(f"{target.rstrip('/')}/{path}")
        sizes = written.groupBy(part).count().collect()  # one row for each part
    new = tuple(Folder(f"{path}/{part}={name}", n, None, name) for name, n in sizes)
    marks = {k: v.isoformat() for k, v in (progress or {}).items()}

    def swap(s: State) -> State:
        rest = tuple(f for f in s.folders if f.part not in touched)
        return replace(s, schema=kept.schema.json(), folders=(*rest, *new), progress=s.progress | marks)

    _commit(spark, target, swap)
    return sum(f.rows for f in new)


def read_progress(spark: SparkSession, target: str, name: str) -> datetime | None:
    """The latest value recorded under ``name`` for the table, or None."""
    found = state(spark, target).progress.get(name)
    return found and datetime.fromisoformat(found)


def record_progress(spark: SparkSession, target: str, name: str, value: datetime) -> None:
    """Record a progress mark, for example the last change applied."""
    _commit(spark, target, lambda s: replace(s, progress=s.progress | {name: value.isoformat()}))
