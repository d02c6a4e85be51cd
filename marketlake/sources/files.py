"""Raw landing files: one folder per feed and day, NDJSON or headered CSV.

Layout: ``<root>/<feed>/dt=<YYYY-MM-DD>/<file>``.  Reading gives every line the
landing columns that the landed tables carry: ``source_file`` (the path from
the feed's folder on, with an optional prefix), ``line_no`` (1-based) and
``landed_at``.  The same line parsing then serves batch reads and streams.

Large files are read by several tasks.  Spark tells each line's file and
split; lines are counted per split, and the counts of the splits before give
each line its number in the file.

Whoever lands a file may state its name and landing time in the feed's
manifest (``<feed>/_landed``).  File systems lose or change a file's own time
when it is copied, so that time only counts for files without an entry.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.contracts import EMAIL_HEADER, FeedContract
from marketlake.session import new_workspace

# How timestamps are written into landed JSON; readers accept it and the
# raw feeds' 'yyyy-MM-dd HH:mm:ss' alike.
JSON_WRITE_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd",
                      "timeZone": "UTC"}
JSON_READ_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])
MANIFEST_SCHEMA = "path string, source_file string, landed_at timestamp"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _below_feed(path: Column, contract: FeedContract) -> Column:
    """The part of a path from the feed's own folder on."""
    return F.regexp_extract(path, rf"^(?:.*/)?({contract.name}/dt=.*)$", 1)


def landing_days(spark: SparkSession, root: str, contract: FeedContract) -> dict[date, int]:
    """The feed's landing days and the bytes that landed on each, from one folder listing."""
    fs, folder = _file_system(spark, f"{root.rstrip('/')}/{contract.name}")
    if not fs.exists(folder):
        return {}
    days = [s.getPath() for s in fs.listStatus(folder) if s.isDirectory() and s.getPath().getName().startswith("dt=")]
    return {date.fromisoformat(p.getName()[3:]): fs.getContentSummary(p).getLength() for p in days}


def feed_folders(spark: SparkSession, root: str, contract: FeedContract, days: Iterable[date | str] | None = None) -> list[str]:
    """The feed's folder, or those of its ``dt=`` folders for the given days that exist.

    Files are found recursively below them, so a feed may nest further
    folders (hourly web files sit under ``hour=HH``).
    """
    base = f"{root.rstrip('/')}/{contract.name}"
    folders = [base] if days is None else [f"{base}/dt={d}" for d in sorted({str(x) for x in days})]
    return [f for f in folders if (lambda fs, path: fs.exists(path))(*_file_system(spark, f))]


def read_manifest(spark: SparkSession, root: str, contract: FeedContract) -> DataFrame:
    """``path, source_file, landed_at`` of the files whose sender stated them; the latest entry counts."""
    path = f"{root.rstrip('/')}/{contract.name}/_landed"
    fs, folder = _file_system(spark, path)
    entries = spark.read.schema(MANIFEST_SCHEMA).parquet(path) if fs.exists(folder) else spark.createDataFrame([], MANIFEST_SCHEMA)
    latest = entries.groupBy("path").agg(F.max(F.struct("landed_at", "source_file")).alias("entry"))
    return latest.select("path", "entry.source_file", "entry.landed_at")


def _named(files: DataFrame, manifest: DataFrame, source_prefix: str) -> DataFrame:
    """``source_file`` and ``landed_at`` of rows with ``path`` and ``modified``."""
    stated = manifest.select("path", F.col("source_file").alias("_stated"), F.col("landed_at").alias("_landed"))
    return files.join(stated, "path", "left").withColumns({
        "source_file": F.coalesce("_stated", F.concat(F.lit(source_prefix), F.col("path"))),
        "landed_at": F.coalesce("_landed", "modified"),
    }).drop("_stated", "_landed")


def number_lines(lines: DataFrame, manifest: DataFrame, source_prefix: str = "") -> DataFrame:
    """Give lines read from files their file's name and landing time and their number in it.

    ``lines`` has ``value, path, split, modified``.  A task reads a split's
    lines in order, so a line's place in its split is its row id less the
    split's first.  The table of splits has one row for each; it is stored
    first, so that Spark knows its size and sends it to the lines if small.
    """
    rows = lines.withColumn("_row", F.monotonically_increasing_id())
    splits = rows.groupBy("path", "split", "modified").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.expr("sum(_lines) over (partition by path order by split) - _lines")
    stored = new_workspace(lines.sparkSession, "line-splits")
    _named(splits.withColumn("_shift", before - F.col("_first") + 1), manifest, source_prefix).select(
        "path", "split", "_shift", "source_file", "landed_at").write.parquet(stored)
    known = lines.sparkSession.read.schema("path string, split long, _shift long, source_file string, landed_at timestamp").parquet(stored)
    return rows.join(known, ["path", "split"]).select(
        "source_file", (F.col("_row") + F.col("_shift")).cast("int").alias("line_no"), F.col("value").alias("line"), "landed_at")


def _lines_of(reader, folders, contract: FeedContract) -> DataFrame:
    lines = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", True).load(folders)
    return lines.select("value", _below_feed(F.col("_metadata.file_path"), contract).alias("path"),
                        F.col("_metadata.file_block_start").alias("split"), F.col("_metadata.file_modification_time").alias("modified"))


def landing_lines(spark: SparkSession, root: str, contract: FeedContract,
                  days: Iterable[date | str] | None = None, source_prefix: str = "") -> DataFrame:
    """Numbered lines of a feed's landing files (the shape of ``email_lines``)."""
    folders = feed_folders(spark, root, contract, days)
    if not folders:
        return spark.createDataFrame([], LINE_SCHEMA)
    return number_lines(_lines_of(spark.read, folders, contract), read_manifest(spark, root, contract), source_prefix)


def landing_line_stream(spark: SparkSession, root: str, contract: FeedContract,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of each newly landed file once, oldest file first; :func:`number_lines` completes each micro-batch."""
    reader = spark.readStream.option("maxFileAge", "36500000d").option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines_of(reader, f"{root.rstrip('/')}/{contract.name}", contract)


def landing_files(spark: SparkSession, root: str, contract: FeedContract,
                  days: Iterable[date | str] | None = None, source_prefix: str = "") -> DataFrame:
    """``source_file, landed_at`` of every landed file; no file is opened.

    Spark passes over files without a single byte, here as in every read.
    """
    folders = feed_folders(spark, root, contract, days)
    if not folders:
        return spark.createDataFrame([], "source_file string, landed_at timestamp")
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folders)
    found = found.select(_below_feed(F.col("_metadata.file_path"), contract).alias("path"), F.col("modificationTime").alias("modified"))
    return _named(found, read_manifest(spark, root, contract), source_prefix).select("source_file", "landed_at")


def parse_json_lines(lines: DataFrame, contract: FeedContract) -> DataFrame:
    """Type NDJSON lines with the feed schema, keeping the landing columns.

    Missing fields become null and extra fields are dropped.  A line that is
    not a JSON object keeps its text in ``_corrupt_record``; empty lines are
    not records.
    """
    schema = T.StructType(list(contract.schema.fields) + [T.StructField("_corrupt_record", T.StringType())])
    parsed = lines.where(F.col("line") != "").withColumn("_rec", F.from_json("line", schema, JSON_READ_OPTIONS))
    return parsed.select(*[F.col(f"_rec.{c}").alias(c) for c in contract.columns],
                         "source_file", "line_no", "landed_at", F.col("_rec._corrupt_record").alias("_corrupt_record"))


def split_malformed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Separate records that parsed from lines that did not (kept for review)."""
    bad = F.col("_corrupt_record").isNotNull()
    return parsed.where(~bad).drop("_corrupt_record"), parsed.where(bad)


def read_json_feed(spark: SparkSession, root: str, contract: FeedContract, days=None,
                   source_prefix: str = "") -> tuple[DataFrame, DataFrame]:
    """Typed records and malformed lines of a JSON feed's landing days."""
    return split_malformed(parse_json_lines(landing_lines(spark, root, contract, days, source_prefix), contract))


def record_lines(landed: DataFrame, contract: FeedContract) -> DataFrame:
    """Landed records rendered back to their file text, one row per line, with the landing time."""
    if "line" in landed.columns:
        return landed.select("source_file", "line_no", "line", "landed_at")
    as_json = F.to_json(F.struct(*contract.columns), JSON_WRITE_OPTIONS)
    return landed.select("source_file", "line_no", as_json.alias("line"), "landed_at")


WRITTEN_SCHEMA = "source_file string, path string, lines long"


def _file_writer(target_root: str):
    """Per task: write each file's lines in order, under a hidden name until the file is whole."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(target_root if "://" in target_root else
                                            "file://" + target_root)
        current, path, hidden, stream, count = None, None, None, None, 0
        done = []

        def finish():
            stream.close()
            fs.move(hidden, path)
            done.append((current, path, count))

        for pdf in batches:
            for sf, rel, line in zip(pdf["source_file"], pdf["_target"], pdf["line"]):
                if sf != current:
                    if stream is not None:
                        finish()
                    current, path, count = sf, f"{base}/{rel}", 0
                    folder, name = path.rsplit("/", 1)
                    hidden = f"{folder}/.{name}.{uuid.uuid4().hex}"
                    fs.create_dir(folder, recursive=True)
                    stream = fs.open_output_stream(hidden)
                stream.write(((line or "") + "\n").encode("utf-8"))
                count += 1
            if done:
                yield pd.DataFrame(done, columns=["source_file", "path", "lines"])
                done = []
        if stream is not None:
            finish()
            yield pd.DataFrame(done, columns=["source_file", "path", "lines"])

    return write


def land_files(lines: DataFrame, target_root: str, contract: FeedContract) -> DataFrame:
    """Write each source file's lines, in line order, to ``<target>/<feed>/dt=<day>/<path below dt>``.

    The part of the source path below its ``dt=`` folder is kept (web files
    sit in ``hour=HH`` folders), so distinct source files never collide.
    Files are distributed over tasks by name; each file is written whole by
    one task through Arrow's file system layer, which reaches local, HDFS
    and object stores alike.  The manifest gets the files' names and landing
    times first, so that whoever sees a file finds its entry.  Returns one
    row per written file; evaluating it writes them.
    """
    target_root = target_root.rstrip("/")
    day = F.regexp_extract("source_file", r"dt=(\d{4}-\d{2}-\d{2})", 1)
    below = F.regexp_extract("source_file", r"dt=\d{4}-\d{2}-\d{2}/(.+)$", 1)
    name = F.when(below != "", below).otherwise(F.regexp_extract("source_file", r"([^/]+)$", 1))
    target = F.concat_ws("/", F.lit(contract.name), F.concat(F.lit("dt="), day), name)
    entries = lines.groupBy(target.alias("path"), "source_file").agg(F.max("landed_at").alias("landed_at"))
    entries.write.mode("append").parquet(f"{target_root}/{contract.name}/_landed")
    rows = (
        lines.select("source_file", "line_no", "line", target.alias("_target"))
        .repartition("source_file")
        .dropDuplicates(["source_file", "line_no"])
        .sortWithinPartitions("source_file", "line_no")
    )
    return rows.mapInPandas(_file_writer(target_root), WRITTEN_SCHEMA)


def landed_file_counts(spark: SparkSession, target_root: str, contract: FeedContract) -> DataFrame:
    """Per feed and landing day, files and records read back from the landing folder.

    Records are lines other than empty lines and, for CSV, the header line.
    """
    lines = landing_lines(spark, target_root, contract)
    is_record = F.col("line") != ""
    if contract.file_format == "csv":
        is_record = is_record & (F.col("line_no") > 1)
    return lines.groupBy(F.to_date(F.regexp_extract("source_file", r"dt=(\d{4}-\d{2}-\d{2})", 1)).alias("ingest_date")).agg(
        F.count_distinct("source_file").alias("files"), F.count_if(is_record).alias("records"),
    ).select(F.lit(contract.name).alias("source"), "ingest_date", "files", "records")


__all__ = [
    "EMAIL_HEADER", "LINE_SCHEMA", "land_files", "landed_file_counts", "landing_days", "landing_files",
    "landing_line_stream", "landing_lines", "number_lines", "parse_json_lines", "read_json_feed", "read_manifest",
    "record_lines", "split_malformed",
]
