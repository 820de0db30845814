"""One configured run: mask a folder of files or a table by a plain mapping list, export the result, report it.

Settings are a dictionary, as read from a YAML or JSON file::

    database:      {source_table: /data/users_raw.parquet, target_table: /data/users_masked}
    file_mode:     {enabled: true, input_path: /data/landing, output_path: /data/masked}
    export:        {enabled: true, format: csv, output_dir: /data/exports, file_name: users}
    mappings:      [{source: full_name, target: full_name, method: fake_name}, ...]
    anonymization: {locale: de_DE, use_ascii: true, seed: "42"}

All paths may lie on any file system that Spark reads.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.operators.mapping import mask_frame
from veilframe.operators.rules import RECORD_COLUMNS, Rule, RuleError, check_rules
from veilframe.operators.vocab import DEFAULT_LOCALE, FakeVocabulary
from veilframe.plans.files import mask_json_files, mask_workbook_files
from veilframe.plans.jobs import ConstraintError, RunReport, key_problems
from veilframe.sources import exports, published

DEFAULT_SEED = "42"
JSON_FILES, WORKBOOKS = "*.[jJ][sS][oO][nN]", "*.[xX][lL][sS][xX]"

SHIPPED_MAPPINGS = [
    {"source": "full_name", "target": "full_name", "method": "fake_name"},
    {"source": "email", "target": "email", "method": "fake_email"},
    {"source": "salary", "target": "salary_status", "method": "salary_bucket"},
]


@dataclass(frozen=True)
class ConfiguredRun:
    """``masked`` has path, position and the masked columns; ``left_out`` has path, position and the reason."""

    masked: DataFrame
    left_out: DataFrame
    report: RunReport
    csv_folder: str | None = None


def mapping_rules(settings: dict) -> list[Rule]:
    """The mapping list of the settings as masking rules, numbered in its order."""
    options = settings.get("anonymization") or {}
    locale, ascii = options.get("locale") or DEFAULT_LOCALE, options.get("use_ascii", True)
    seed = str(options.get("seed", DEFAULT_SEED))
    rules = []
    for number, mapping in enumerate(settings.get("mappings") or [], 1):
        missing = {"source", "target", "method"} - mapping.keys()
        if missing:
            raise RuleError(f"mapping {number} lacks {', '.join(sorted(missing))}")
        rules.append(Rule(number, "settings", mapping["source"], mapping["target"], mapping["method"], seed, locale, ascii))
    return rules


def files_in(spark: SparkSession, folder: str, names: str) -> DataFrame:
    """Path within ``folder``, modification_time, length and content of its files, at any depth, whose names match."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    base = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).getPath()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", names).load(folder)
    # The folder may itself be a single file, which then goes by its name.
    within = F.when(F.col("path") == base.toString(), base.getName()).otherwise(F.substr("path", F.lit(len(base.toString()) + 2)))
    return files.select(within.alias("path"), F.col("modificationTime").alias("modification_time"), "length", "content")


def _mask_folder(spark: SparkSession, settings: dict, rules: list[Rule], vocab: FakeVocabulary) -> tuple[DataFrame, DataFrame]:
    check_rules(rules, RECORD_COLUMNS)
    paths = settings["file_mode"]
    # Runs with equal mappings go on where the last one ended; others start anew.
    out = f"{paths['output_path'].rstrip('/')}/{hashlib.sha256(repr(rules).encode()).hexdigest()[:12]}"
    records = mask_json_files(files_in(spark, paths["input_path"], JSON_FILES), rules, vocab, f"{out}/json")
    rows = mask_workbook_files(files_in(spark, paths["input_path"], WORKBOOKS), rules, vocab, f"{out}/workbooks")
    rows = {name: table.withColumnRenamed("row_number", "position") for name, table in rows.items()}
    left_out = [kind[name] for kind in (records, rows) for name in ("rejects", "quarantine")]
    others = files_in(spark, paths["input_path"], "*").select("path", F.lit("neither JSON nor a workbook").alias("reason"))
    problems = others.where("lower(path) not rlike '[.](json|xlsx)$'").withColumn("position", F.lit(None).cast("int"))
    for table in left_out:
        problems = problems.unionByName(table, allowMissingColumns=True)
    return records["masked"].unionByName(rows["masked"]), problems.select("path", "position", "reason")


def _mask_source_table(spark: SparkSession, settings: dict, rules: list[Rule], vocab: FakeVocabulary) -> tuple[DataFrame, DataFrame]:
    source, target = (settings["database"][name].rstrip("/") for name in ("source_table", "target_table"))
    table = spark.read.parquet(source)
    check_rules(rules, table.columns)
    nulls, repeated = key_problems(table)
    if nulls or repeated:
        raise ConstraintError(f"{nulls} null ids and {repeated} repeated ids; target left unchanged")
    masked = mask_frame(table, rules, vocab).select("id", *(r.target for r in rules), F.localtimestamp().alias("created_at"))
    published.publish(masked, target)
    name = source.rsplit("/", 1)[-1].removesuffix(".parquet")
    rows = published.read_published(spark, target).select(F.lit(name).alias("path"), F.lit(None).cast("int").alias("position"), "*")
    return rows, spark.createDataFrame([], "path string, position int, reason string")


def run_configured(spark: SparkSession, settings: dict, vocab: DataFrame) -> ConfiguredRun:
    """Run the masking that ``settings`` describe, with fakes drawn from the word lists ``vocab``.

    In file mode, every JSON file of the input folder gives a masked JSON
    array, and rows of workbooks a masked table; what could not be read or has
    no id is listed in ``left_out``.  Otherwise the source table is masked into
    the target table, which gets the id, the mappings' targets and the load
    time, and is exported as CSV if the settings ask for it.  Unknown methods,
    missing sources and repeated targets raise a RuleError before anything is
    written.
    """
    start = time.perf_counter()
    rules, words = mapping_rules(settings), FakeVocabulary(vocab)
    export = settings.get("export") or {}
    if export.get("enabled") and export.get("format", "csv") != "csv":
        raise ValueError(f"unknown export format {export['format']!r}")
    csv_folder = None
    if (settings.get("file_mode") or {}).get("enabled"):
        masked, left_out = _mask_folder(spark, settings, rules, words)
    else:
        masked, left_out = _mask_source_table(spark, settings, rules, words)
        if export.get("enabled"):
            csv_folder = f"{export['output_dir'].rstrip('/')}/{export['file_name']}-{uuid.uuid4().hex[:12]}"
            exports.write_csv(masked.drop("path", "position"), csv_folder)
    return ConfiguredRun(masked, left_out, RunReport(masked.count(), time.perf_counter() - start), csv_folder)
