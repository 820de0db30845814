"""Queries over landed JSON export files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from veilframe.operators.mapping import mask_frame
from veilframe.operators.rules import RECORD_COLUMNS, Rule
from veilframe.operators.serial import with_serial
from veilframe.operators.vocab import FakeVocabulary
from veilframe.plans.context import masking_context
from veilframe.session import checkpoint_folder, stored, work_folder
from veilframe.sources import exports, published
from veilframe.sources.json_files import decode_files, file_outcomes, file_records, unreadable_reason
from veilframe.sources.tables import is_missing_path, read_table
from veilframe.sources.workbooks import read_workbooks, workbook_records
from veilframe.sources.workbooks import unreadable_workbooks as unreadable

# Width limits of the keyed target table, in characters (code points).
WIDTH_LIMITS = {"full_name": 255, "email": 255, "salary": 50}


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_files")


def detect_file_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """path, encoding, readable, objects for every landed file."""
    return file_outcomes(decode_files(landed_files(spark, folder)))


def unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that give no records, with the reason."""
    d = file_outcomes(decode_files(landed_files(spark, folder)))
    return d.where(~F.col("readable")).select("path", "encoding", unreadable_reason().alias("reason"))


def ingest_user_files(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per object of every readable landed file."""
    return file_records(decode_files(landed_files(spark, folder)))


def assign_serial_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense serial 1..N over ingested records ordered by (path, position)."""
    records = ingest_user_files(spark, folder).select("path", "position")
    return with_serial(records, ["path", "position"]).select("path", "position", "serial")


def record_violations(records: DataFrame) -> DataFrame:
    """(path, position, id, rule) for each record and width or key rule it breaks.

    Repeated ids are found with a grouped count, where partial aggregation
    keeps a hot id cheap, and joined back to the records; Spark broadcasts
    them when they are few and splits skewed partitions otherwise.
    """
    dup_ids = (
        records.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("id", F.lit(True).alias("dup"))
    )
    flagged = records.join(dup_ids, on="id", how="left")
    rules = [F.when(F.col("id").isNull(), F.lit("null_id")), F.when(F.col("dup"), F.lit("duplicate_id"))]
    rules += [F.when(F.length(c) > n, F.lit(f"{c}_too_long")) for c, n in WIDTH_LIMITS.items()]
    return flagged.select("path", "position", "id", F.explode(F.array_compact(F.array(*rules))).alias("rule"))


def check_record_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested records a keyed target with width limits would reject.

    The records are read twice (repeated ids, then every rule), so they are
    checkpointed once instead of decoding the files twice.
    """
    checkpoint_folder(spark)
    return record_violations(ingest_user_files(spark, folder).checkpoint())


def dedupe_file_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per id: from the latest file, ties by greater path then position."""
    records = decode_files(landed_files(spark, folder)).where(F.col("id").isNotNull())
    order = F.struct("modification_time", "path", "position", "full_name", "email", "salary")
    latest = records.groupBy("id").agg(F.max(order).alias("r"))
    return latest.select("id", "r.path", "r.position", "r.full_name", "r.email", "r.salary")


def file_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per modification day: files, readable files, records, keyless records, bytes."""
    d = decode_files(landed_files(spark, folder))
    is_file = F.col("position").isNull()
    return d.groupBy(F.to_date("modification_time").alias("day")).agg(
        F.count_if(is_file).alias("files"),
        F.count_if(is_file & F.col("readable")).alias("readable_files"),
        F.count("position").alias("records"),
        F.count_if(~is_file & F.col("id").isNull()).alias("keyless_records"),
        F.sum(F.when(is_file, F.col("length"))).cast("bigint").alias("bytes"),
    )


MANIFEST_SCHEMA = "path string, run string"
SHIPPED_COLUMNS = (*RECORD_COLUMNS, "salary_status")


def _masked_columns(rules: list[Rule]) -> list[str]:
    """Columns of masked records: those of the input, then the new targets."""
    return [*RECORD_COLUMNS, *(r.target for r in rules if r.target != r.source)]


def _manifest(spark: SparkSession, out: str) -> DataFrame | None:
    """Paths and runs of the committed files; None before the first commit."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).json(f"{out}/_manifest")
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise


def mask_files_job(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Mask the table of landed JSON files by its rules; see ``mask_json_files``."""
    ctx = masking_context(spark, folder, "user_files")
    return mask_json_files(landed_files(spark, folder), ctx.rules, ctx.vocab, out)


def mask_json_files(files: DataFrame, rules: list[Rule], vocab: FakeVocabulary, out: str) -> dict[str, DataFrame]:
    """Mask every file into one masked JSON array per readable file under ``out``.

    Each run writes into its own folders: ``out/masked/run=<id>`` (the masked
    records with their position in the input file), ``out/files/run=<id>``
    (the same records as one JSON array per file, keys in the order of the
    input), ``out/rejects/run=<id>`` (unreadable files with the reason) and
    ``out/quarantine/run=<id>`` (objects without an integer id).  It then
    commits by appending the paths it processed to ``out/_manifest``.  A
    restart skips the files of committed runs; a run that died before its
    commit is ignored and its files are processed again.  Returns the masked
    records, the rejects and the quarantine of all committed runs.
    """
    spark, columns = files.sparkSession, _masked_columns(rules)
    done = _manifest(spark, out)
    if done is not None:
        files = files.join(done.select("path"), on="path", how="left_anti")
        if files.select("path").isEmpty():
            return committed_mask_files(spark, out, columns)
    run = uuid.uuid4().hex[:12]
    decoded = stored(decode_files(files), "decoded_files")
    outcomes = file_outcomes(decoded)
    outcomes.where(~F.col("readable")).select("path", unreadable_reason().alias("reason")).write.parquet(
        f"{out}/rejects/run={run}"
    )
    records = decoded.where("position is not null")
    records.where(F.col("id").isNull()).select("path", "position", F.lit("no integer id").alias("reason")).write.parquet(
        f"{out}/quarantine/run={run}"
    )
    masked = mask_frame(records.where(F.col("id").isNotNull()), rules, vocab, keep_source=True)
    masked.select("path", "position", *columns, "keys").write.parquet(f"{out}/masked/run={run}")
    written = spark.read.schema(f"{_masked_schema(columns)}, keys array<string>").parquet(f"{out}/masked/run={run}")
    # A readable file without any usable record still gets its (empty) array.
    readable = outcomes.where("readable").select("path")
    exports.write_json_arrays(
        written.unionByName(readable, allowMissingColumns=True).withColumnRenamed("path", "source"),
        "source", "position", columns, f"{out}/files/run={run}",
        key_order=F.concat("keys", F.array(*map(F.lit, columns[len(RECORD_COLUMNS):])).cast("array<string>")),
    )
    outcomes.select("path", F.lit(run).alias("run")).write.mode("append").json(f"{out}/_manifest")
    return committed_mask_files(spark, out, columns)


def _masked_schema(columns: Sequence[str]) -> str:
    return ", ".join(["path string", "position int", "id bigint", *(f"`{c}` string" for c in columns[1:])])


def committed_mask_files(spark: SparkSession, out: str, columns: Sequence[str] = SHIPPED_COLUMNS) -> dict[str, DataFrame]:
    """Masked records, rejects and quarantine of the committed runs under ``out``."""
    runs = _manifest(spark, out).select("run").distinct()

    def committed(kind: str, schema: str) -> DataFrame:
        rows = spark.read.schema(f"{schema}, run string").parquet(f"{out}/{kind}")
        return rows.join(runs, "run", "left_semi").drop("run")

    return {
        "masked": committed("masked", _masked_schema(columns)),
        "rejects": committed("rejects", "path string, reason string"),
        "quarantine": committed("quarantine", "path string, position int, reason string"),
    }


def mask_files(spark: SparkSession, folder: str) -> DataFrame:
    """Masked records of every landed JSON file with their position in it; each file is also written as a masked array."""
    out = work_folder(spark, "masked_files")
    mask_files_job(spark, folder, out)
    again = mask_files_job(spark, folder, out)  # a restart finds every file committed and adds nothing
    return again["masked"].select("path", "position", "id", "full_name", "email", "salary", "salary_status")


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every readable workbook's first sheet."""
    return workbook_records(read_workbooks(read_table(spark, folder, "workbook_files")))


def unreadable_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Landed workbooks that could not be read, with the reason."""
    return unreadable(read_workbooks(read_table(spark, folder, "workbook_files")))


def mask_workbooks_job(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Mask the table of landed workbooks by its rules; see ``mask_workbook_files``."""
    ctx = masking_context(spark, folder, "workbook_files")
    return mask_workbook_files(read_table(spark, folder, "workbook_files"), ctx.rules, ctx.vocab, out)


def mask_workbook_files(workbooks: DataFrame, rules: list[Rule], vocab: FakeVocabulary, out: str) -> dict[str, DataFrame]:
    """Mask the rows of every workbook's first sheet into the published table ``out/masked``.

    Unreadable workbooks go to ``out/rejects`` with the reason and rows
    without an id to ``out/quarantine``.  The workbooks are decoded once; the
    three tables come from the same stored cells, and a later run replaces them.
    """
    cells = stored(read_workbooks(workbooks), "workbook_cells")
    rows = workbook_records(cells)
    masked = mask_frame(rows.where(F.col("id").isNotNull()), rules, vocab, keep_source=True)
    tables = {
        "masked": masked.select("path", "row_number", *_masked_columns(rules)),
        "rejects": unreadable(cells),
        "quarantine": rows.where(F.col("id").isNull()).select("path", "row_number", F.lit("blank id").alias("reason")),
    }
    for name, table in tables.items():
        published.publish(table, f"{out}/{name}")
    return {name: published.read_published(workbooks.sparkSession, f"{out}/{name}") for name in tables}


def mask_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook user rows masked by the workbook rules; rejects and quarantine are written beside them."""
    return mask_workbooks_job(spark, folder, work_folder(spark, "masked_workbooks"))["masked"]
