"""The landing zone for monthly CSV files.

Gzip is not splittable, so each file must be decompressed by a single task. A large monthly file
may therefore also arrive as a directory of the same name, containing gzip part files that each
start with the header. Both layouts are read the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import files
from triplake.operators.joins import broadcast_if_small
from triplake.services import Service
from triplake.session import materialize
from triplake.sources.csv_lines import (
    HEADER_NAMES,
    names_a_typed_column,
    parse_lines,
    drop_header_lines,
)

# Bounds on the default number of lines per part in restored files.
_SMALLEST_PART, _LARGEST_PART = 20_000, 2_000_000

# Lines from a gzip file above this size are repartitioned so they can be parsed in parallel.
REPARTITION_THRESHOLD_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class CsvFiles:
    """CSV files as DataFrames: ``headers`` has one row per file and ``lines`` one per data line."""

    headers: DataFrame
    lines: DataFrame

    def parse(self, keep_as_string: Sequence[str] = ()) -> DataFrame:
        return parse_lines(self.lines, self.headers, keep_as_string)


@dataclass(frozen=True)
class LandedFiles(CsvFiles):
    """CSV files in the landing zone. Avoid repeated scans, since each one decompresses them.

    The text reader cannot distinguish a part file's header from a later duplicate of it, so
    ``marked_lines`` retains the headers. ``header_of`` holds the part file's path on every line
    that equals its header.
    """

    marked_lines: DataFrame
    headers_are_bad_lines: bool

    def parse(self, keep_as_string: Sequence[str] = ()) -> DataFrame:
        """Parse in a single pass. Headers fail validation and are dropped by ``bad_lines``."""
        lines = self.marked_lines if self.headers_are_bad_lines else self.lines
        return parse_lines(lines, self.headers, keep_as_string)

    def column_names(self) -> dict[str, list[str]]:
        """Return lowercase column names per file. A header with unclosed quotes yields one name."""
        names_sql = f"coalesce({HEADER_NAMES}, array(lower(header_line)))"
        return dict(self.headers.selectExpr("file_name", names_sql).collect())


@dataclass(frozen=True)
class Landing:
    spark: SparkSession
    folder: str

    def file_names(self) -> list[str]:
        return files.list_names(self.spark, self.folder)

    def months(self, service: Service) -> list[date]:
        """Return the months for which the service has a file in the landing zone."""
        return list(filter(None, map(service.month_of_file, self.file_names())))

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def open(self, names: Sequence[str]) -> LandedFiles:
        """Open only the named files, failing fast if ``names`` is empty or a file is missing."""
        if not names:
            raise ValueError("no files were chosen")
        paths = [self.path(name) for name in names]
        if missing_paths := [
            path for path in paths if not files.exists(self.spark, path)
        ]:
            raise FileNotFoundError(", ".join(missing_paths))
        first_parts = [files.find_first_file(self.spark, path) for path in paths]
        header_lines = [
            files.read_first_line(self.spark, part) for part, _ in first_parts
        ]
        headers = self.spark.createDataFrame(
            pa.table({"file_name": list(names), "header_line": header_lines})
        )
        text_df = self.spark.read.option("recursiveFileLookup", True).text(paths)
        lines = text_df.select(
            self._file_name(F.col("_metadata.file_path")).alias("file_name"),
            F.col("_metadata.file_path").alias("part"),
            F.col("value").alias("line_text"),
        )
        header_of = F.when(F.col("line_text") == F.col("header_line"), F.col("part"))
        lines = lines.join(broadcast_if_small(headers), "file_name").select(
            "file_name", "line_text", header_of.alias("header_of")
        )
        if any(
            part.endswith(".gz") and size > REPARTITION_THRESHOLD_BYTES
            for part, size in first_parts
        ):
            lines = lines.hint("rebalance")
        all_have_typed_columns = all(map(names_a_typed_column, header_lines))
        return LandedFiles(
            headers, drop_header_lines(lines), lines, all_have_typed_columns
        )

    def _file_name(self, uri: Column) -> Column:
        relative_path = F.substring_index(
            uri, f"{files.get_uri_path(self.spark, self.folder)}/", -1
        )
        name = F.substring_index(relative_path, "/", 1)
        decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
        return F.when(uri.contains("%"), decoded).otherwise(name)


def restore_files(
    archive: CsvFiles, folder: str, lines_per_part: int | None = None
) -> Landing:
    """Restore monthly gzip CSV files from archived lines, which must have a ``line_id``.

    A large month is written as a directory of part files to parallelize writes and reads. By
    default, the part count scales with cluster parallelism. Files are staged and moved to their
    final paths once complete.
    """
    spark = archive.lines.sparkSession
    landing = Landing(spark, folder)
    with files.temporary_folder(spark) as temp_dir:
        part_counts = materialize(
            _count_parts_per_file(archive, lines_per_part), temp_dir
        )
        header_lines = part_counts.select(
            "file_name",
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
            F.col("header_line").alias("line_text"),
        )
        part_index = F.pmod(F.xxhash64("line_id"), "parts").alias("part")
        data_lines = archive.lines.join(
            broadcast_if_small(part_counts), "file_name"
        ).select("file_name", part_index, "line_id", "line_text")
        staging_dir = files.UniqueDirectory(spark, landing.path("_drafts")).path
        (
            data_lines.unionByName(header_lines, allowMissingColumns=True)
            .repartition("file_name", "part")
            .sortWithinPartitions("file_name", "part", F.asc_nulls_first("line_id"))
            .drop("line_id")
            .write.partitionBy("file_name", "part")
            .options(compression="gzip", maxRecordsPerFile=0)
            .text(staging_dir)
        )
    for entry in files.list_names(spark, staging_dir):
        name = unquote(entry.partition("=")[2])
        staged_path = f"{staging_dir}/{entry}"
        if name.endswith(".gz") and len(files.list_names(spark, staged_path)) == 1:
            staged_path, _ = files.find_first_file(spark, staged_path)
        files.move(spark, staged_path, landing.path(name))
    return landing


def _count_parts_per_file(archive: CsvFiles, lines_per_part: int | None) -> DataFrame:
    """Return each file's header with the number of ``parts`` to write."""
    line_counts = archive.lines.groupBy("file_name").count()
    num_tasks = 2 * archive.lines.sparkSession.sparkContext.defaultParallelism
    lines_per_task = F.greatest(
        line_counts.agg(F.sum("count")).scalar() / num_tasks, F.lit(_SMALLEST_PART)
    )
    part_size = lines_per_part or F.least(lines_per_task, F.lit(_LARGEST_PART))
    num_parts = F.greatest(F.ceil(F.col("count") / part_size), F.lit(1)).alias("parts")
    return archive.headers.join(line_counts, "file_name", "left").select(
        *archive.headers.columns, num_parts
    )
