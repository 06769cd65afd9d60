"""Bronze layer: date-partitioned JSON files, optionally compressed, with one page per line.

Lines carry no source metadata, so each landing (ingestion batch) also writes a manifest to the
partition, ``_pages-<landing>-<number of files>``, with one row per page. The landing's data files
are named ``part-<landing>-<file_no>-...`` and sorted by feed and page, so each line maps to its
manifest row by position. Files added in any other way are untracked, but are still read normally.

When a rerun replaces a tracked file, it writes a tombstone, ``_retired-<file name>``. A tracked
file that is missing without a tombstone is considered lost. This is detected from the folder
listing alone, and the partition cannot be read until it is repaired.
"""

import dataclasses
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from snaplake.concurrency import run_concurrently
from snaplake.functions import json
from snaplake.functions.columns import floor_div
from snaplake.functions.dates import as_date, date_literal
from snaplake.sources import files
from snaplake.sources.commits import Write
from snaplake.sources.dated import DatedTable, Dates, PartitionListing
from snaplake.sources.inputs import create_small_df

LINE_SCHEMA = StructType([StructField("line", StringType())])
# Per-page manifest columns, excluding the date and the file identifiers.
PAGE_STATS_SCHEMA = (
    "feed_id bigint, page bigint, record_count int, first_id string, last_id string, "
    "keys array<string>, body_bytes bigint"
)

# Matches JSON files, optionally with the extension of a compression codec that Spark can read.
_DATA_FILE_PATTERN = re.compile(
    r".*\.json(\.(gz|bz2|deflate|lz4|snappy|zst))?", re.DOTALL
)
_TRACKED_FILE_PATTERN = r"^part-([0-9a-f]{32})-([0-9]+)-"
_MANIFEST, _RETIRED = "_pages-", "_retired-"
_REQUEST_KEYS = ["extract_date", "feed_id", "page", "attempt"]
_FILE_KEYS = ["extract_date", "landing", "file_no"]
# Pages go to files in consecutive chunks of this size, so a large feed is spread over many files.
_PAGES_PER_RUN = 256
_MIN_FILE_BYTES = 2**20
# Unlike the text writer, the CSV writer supports a custom file extension. With these options,
# valid single-line JSON never triggers quoting, so each page is written verbatim.
_VERBATIM_WRITE_OPTIONS = {
    "extension": "json",
    "sep": "\r",
    "quote": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class UnreadableExtractError(ValueError):
    """An extract folder contains data that a read would skip, or is missing a tracked file."""


@dataclasses.dataclass(frozen=True)
class BronzeTable(DatedTable):
    """Raw extracts, read as the column ``line``. ``file_bytes`` is the target maximum file size."""

    date_column: str = "extract_date"
    schema: StructType = LINE_SCHEMA
    file_format: str = "text"
    file_bytes: int = 2**27

    def data_files(
        self, day: date | str, *, allow_lost: bool = False
    ) -> dict[str, str]:
        """Return a mapping of file name to path for the data files in a date partition.

        Raises ``UnreadableExtractError`` if the folder has any other non-hidden entries, if an
        external write to it is unfinished, or if a tracked file is lost (unless ``allow_lost``).
        """
        paths = self.contents(day)
        if not allow_lost and _find_incomplete_landings(paths):
            raise UnreadableExtractError(
                f"{self.folder(day)} has lost files that were landed; land their feeds again"
            )
        return {name: paths[name] for name in _data_file_names(self.folder(day), paths)}

    def unlisted(self, day: date | str) -> list[str]:
        """Return the names of a partition's data files that are not tracked by any manifest."""
        names = self.contents(day)
        data_names = _data_file_names(self.folder(day), names)
        manifests = _manifests_by_landing(names)
        return [
            name for name in data_names if _parse_file_name(name)[0] not in manifests
        ]

    def read(
        self, dates: Dates | None = None, *, all_columns: bool = False
    ) -> DataFrame:
        """Read the lines of all :meth:`data_files`, optionally restricted to ``dates``."""
        dates = self.dates() if dates is None else list(dates)
        return super().read([day for day in dates if self.data_files(day)])

    def manifest(self, dates: Dates, *, lost: bool = False) -> DataFrame:
        """Return one row per tracked line: date, ``PAGE_STATS_SCHEMA``, ``landing``, ``file_no``.

        If ``lost`` is true, return the rows for the lost files instead.
        """
        stored_schema = f"{PAGE_STATS_SCHEMA}, file_no int"
        dfs = []
        for day in dates:
            paths, file_no = self.contents(day), F.col("file_no")
            file_numbers = (
                _find_incomplete_landings(paths)
                if lost
                else _file_numbers_by_landing(paths)
            )
            dfs += [
                self.spark.read.schema(stored_schema)
                .parquet(f"{paths[name]}/rows")
                .filter(file_no.isin(list(file_numbers[landing])) != lost)
                .withColumns(
                    {"landing": F.lit(landing), "extract_date": date_literal(day)}
                )
                for landing, name in _manifests_by_landing(paths).items()
                if landing in file_numbers
            ]
        if not dfs:
            return create_small_df(
                self.spark, [], f"{stored_schema}, landing string, extract_date date"
            )
        return reduce(DataFrame.unionByName, dfs)

    def files_holding(self, pages_df: DataFrame) -> dict[date, list[str]]:
        """Return the names of the files that contain the given manifest rows, grouped by date."""
        file_keys = set(map(tuple, pages_df.select(*_FILE_KEYS).distinct().collect()))
        listings = {day: self.contents(day) for day in {day for day, _, _ in file_keys}}
        return {
            day: [
                name
                for name in listings[day]
                if (day, *_parse_file_name(name)) in file_keys
            ]
            for day in listings
        }

    def lost_files_of(
        self, extracts_df: DataFrame, dates: Sequence[date]
    ) -> dict[date, list[str]]:
        """Return placeholder names, by date, for lost files that landing ``extracts_df`` supersedes.

        An extract belongs to a single landing, so one found in another landing is already restored.
        """
        join_keys = ["extract_date", "feed_id"]
        lost_df = (
            self.manifest(dates, lost=True).select(*_FILE_KEYS, "feed_id").distinct()
        )
        live_df = (
            self.manifest(dates)
            .select(*join_keys, F.col("landing").alias("holder"))
            .distinct()
        )
        remaining_df = lost_df.join(extracts_df, join_keys, "anti").join(
            live_df, join_keys, "left"
        )
        unrecovered_df = remaining_df.filter(
            F.coalesce("holder", "landing") == F.col("landing")
        ).select(*_FILE_KEYS)
        names = defaultdict(list)
        for day, landing, file_no in (
            lost_df.select(*_FILE_KEYS).subtract(unrecovered_df).collect()
        ):
            names[day].append(f"part-{landing}-{file_no}-lost")
        return names

    def pages(self, dates: Dates | None = None) -> DataFrame:
        """Return each tracked ``line`` with its manifest row, optionally only for ``dates``."""
        dfs = [self.manifest([]).withColumn("line", F.lit(None).cast("string"))]
        for day in self.dates() if dates is None else map(as_date, dates):
            if tracked_files := self.data_files(day).keys() - self.unlisted(day):
                dfs.append(self.pages_in(day, sorted(tracked_files)))
        return reduce(DataFrame.unionByName, dfs)

    def earlier_version(self, day: date | str) -> None:
        """Return None: Bronze is replaced file by file, so removed files are not a full version."""
        return None

    def pages_in(self, day: date, names: Sequence[str]) -> DataFrame:
        """Return the manifest rows for the given tracked files, each joined to its ``line``.

        Evaluating the result fails if a file's line count no longer matches its manifest.
        """
        file_window = Window.partitionBy(*_FILE_KEYS)
        lines_df = self._placed_lines(day, names)
        lines_df = lines_df.withColumn(
            "line_no", F.row_number().over(file_window.orderBy("place"))
        )
        file_ids = ["{}-{}".format(*_parse_file_name(name)) for name in names]
        pages_df = self.manifest([day]).filter(
            F.concat_ws("-", "landing", "file_no").isin(file_ids)
        )
        pages_df = pages_df.withColumn(
            "line_no", F.row_number().over(file_window.orderBy("feed_id", "page"))
        )
        manifest_check = F.assert_true(
            F.isnotnull("line") & F.isnotnull("page"),
            f"A file of {day} differs from its manifest",
        )
        joined_df = pages_df.join(lines_df, [*_FILE_KEYS, "line_no"], "full")
        return joined_df.filter(manifest_check.isNull()).drop("place", "line_no")

    def land(
        self,
        pages_df: DataFrame,
        bodies_df: DataFrame,
        replaced_files: dict[date, Sequence[str]],
        based_on: PartitionListing,
    ) -> None:
        """Write the given pages and their manifests in place of ``replaced_files``.

        ``pages_df`` has the date, ``attempt`` and the ``PAGE_STATS_SCHEMA`` columns. ``bodies_df``
        must contain the ``body`` of each page's attempt; duplicates and extra rows are ignored.
        Bodies are shuffled once and written once, by tasks that assign the final file names.

        Raises ``ConflictError`` if a partition's contents differ from ``based_on``, since a
        concurrent write may have landed the same feeds.
        """
        bytes_by_date = dict(
            pages_df.groupBy("extract_date").agg(F.sum("body_bytes")).collect()
        )
        max_date_bytes = max(bytes_by_date.values(), default=1)
        landing = uuid.uuid4().hex
        cores = self.spark.sparkContext.defaultParallelism
        parallelism = min(cores, max_date_bytes // _MIN_FILE_BYTES)
        file_count = max(math.ceil(max_date_bytes / self.file_bytes), parallelism)
        chunk_hash = F.xxhash64(
            "extract_date", "feed_id", floor_div(F.col("page"), _PAGES_PER_RUN)
        )
        file_no = F.pmod(chunk_hash, file_count).cast("int")
        manifest_df = pages_df.to(
            StructType.fromDDL(f"extract_date date, {PAGE_STATS_SCHEMA}")
        )
        manifest_df = manifest_df.withColumn("file_no", file_no)

        # Semi-join and deduplicate in one shuffle: each selected request adds a null-body marker
        # row that sorts first, and only the row directly after a marker is kept.
        unioned_df = pages_df.select(*_REQUEST_KEYS).unionByName(
            bodies_df.select(*_REQUEST_KEYS, "body").dropna(subset="body"),
            allowMissingColumns=True,
        )
        sort_keys = ["extract_date", "file_no", *_REQUEST_KEYS[1:]]
        request_window = Window.partitionBy(*sort_keys).orderBy(F.isnotnull("body"))
        lines_df = (
            unioned_df.withColumn("file_no", file_no)
            .repartitionById(file_count, F.col("file_no"))
            .withColumn("is_wanted", F.lag(F.isnull("body")).over(request_window))
            .filter("is_wanted")
            .sortWithinPartitions(*sort_keys)
            .withColumn("line", json.to_single_line(F.col("body")))
        )
        with self.writing() as write:
            manifests_path = write.new(f"{self.root}/_manifests")
            write_jobs = (
                partial(self._save_listed, lines_df, write, landing),
                partial(
                    manifest_df.write.parquet,
                    manifests_path,
                    partitionBy="extract_date",
                ),
            )
            run_concurrently(self.spark, write_jobs, lambda job: job())
            for day in bytes_by_date:
                staging_path = write.new(self.folder(day))
                name = f"{_MANIFEST}{landing}-{len(files.list_folder(self.spark, staging_path))}"
                files.move(
                    self.spark,
                    f"{manifests_path}/extract_date={day}",
                    f"{staging_path}/{name}/rows",
                )
            for day in bytes_by_date.keys() | replaced_files.keys():
                self._retire(write, day, replaced_files.get(day, []))
                write.rely_on(self.folder(day), based_on.get(day, []))

    def compress(self, day: date | str) -> int:
        """Rewrite a partition's non-gzip files with gzip and return how many were rewritten.

        Tracked files keep their file number and line order, so their manifests remain valid.
        """
        self.settle(day)
        initial_listing = self.contents(day)
        day, untracked_files, files_by_landing = (
            as_date(day),
            set(self.unlisted(day)),
            {},
        )
        files_to_compress = [
            name for name in self.data_files(day) if not name.endswith(".gz")
        ]
        for name in files_to_compress:
            files_by_landing.setdefault(
                None if name in untracked_files else _parse_file_name(name)[0], []
            ).append(name)
        if not files_to_compress:
            return 0
        with self.writing() as write:
            for landing, names in files_by_landing.items():
                lines_df = self._placed_lines(day, names)
                if landing is None:
                    self._save(lines_df, write.new(self.root), compression="gzip")
                    continue
                file_count = max(_parse_file_name(name)[1] for name in names) + 1
                lines_df = lines_df.repartitionById(file_count, F.col("file_no"))
                lines_df = lines_df.sortWithinPartitions("extract_date", "place")
                self._save_listed(lines_df, write, landing, compression="gzip")
            write.swap(self.folder(day), files_to_compress)
            write.rely_on(self.folder(day), initial_listing)
        return len(files_to_compress)

    def _placed_lines(self, day: date, names: Iterable[str]) -> DataFrame:
        """Read each ``line`` of the given files with its file keys and in-file order, ``place``."""
        paths = self.data_files(day, allow_lost=True)
        file_name = F.col("_metadata.file_name")
        position = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        )
        partition_date = F.regexp_extract(
            "_metadata.file_path", r"=([0-9-]+)/[^/]*$", 1
        )
        return self.spark.read.text(
            [files.escape_glob(paths[name]) for name in names]
        ).select(
            partition_date.cast("date").alias("extract_date"),
            F.regexp_extract(file_name, _TRACKED_FILE_PATTERN, 1).alias("landing"),
            F.regexp_extract(file_name, _TRACKED_FILE_PATTERN, 2)
            .try_cast("int")
            .alias("file_no"),
            position.alias("place"),
            F.col("value").alias("line"),
        )

    def _retire(self, write: Write, day: date, retired_files: Sequence[str]) -> None:
        """Remove files from a partition, keeping tombstones until their landing is fully retired."""
        folder = self.folder(day)
        names = set(self.contents(day) if retired_files else [])
        tombstoned = [
            name.removeprefix(_RETIRED) for name in names if name.startswith(_RETIRED)
        ]
        retired_numbers = _file_numbers_by_landing([*tombstoned, *retired_files])
        to_remove = names.intersection(retired_files)
        for landing, manifest in _manifests_by_landing(names).items():
            if len(retired_numbers[landing]) == _manifest_file_count(manifest):
                to_remove |= {
                    manifest,
                    *(
                        _RETIRED + file
                        for file in tombstoned
                        if _parse_file_name(file)[0] == landing
                    ),
                }
                continue
            for name in (
                file for file in retired_files if _parse_file_name(file)[0] == landing
            ):
                files.touch(self.spark, f"{write.new(folder)}/{_RETIRED}{name}")
        write.swap(folder, to_remove)

    def _save_listed(
        self, lines_df: DataFrame, write: Write, landing: str, **options
    ) -> None:
        """Write ``lines_df`` as tracked files. Each row's Spark partition ID must be ``file_no``."""
        in_expected_partition = F.spark_partition_id() == F.col("file_no")
        line = F.when(in_expected_partition, F.col("line")).otherwise(
            F.raise_error("A page left its partition")
        )
        options |= {
            "mapreduce.output.basename": f"part-{landing}",
            "maxRecordsPerFile": 0,
        }
        options |= _VERBATIM_WRITE_OPTIONS | files.NO_SUCCESS_MARKER_OPTIONS
        writer = lines_df.select("extract_date", line.alias("line")).write.options(
            **options
        )
        writer.partitionBy("extract_date").csv(write.new(self.root), mode="append")

    def _save(self, df: DataFrame, root: str, **options) -> None:
        """Write arbitrary lines with the text writer, then rename the output files to ``.json``."""
        super()._save(df.select("extract_date", _sanitize_line()), root, **options)
        for day in self._dates_under(root):
            files.set_file_extension(self.spark, f"{root}/extract_date={day}", ".json")

    def _save_nothing(self, schema: StructType, folder: str) -> None:
        files.make_folder(self.spark, folder)


def write_bronze_lines(lines_df: DataFrame, root: str) -> BronzeTable:
    """Write a DataFrame of raw lines as untracked Bronze files."""
    bronze = BronzeTable(lines_df.sparkSession, root)
    bronze.replace(lines_df)
    return bronze


def resolve_extract_path(
    spark: SparkSession, path: str, day: date
) -> tuple[BronzeTable, date] | None:
    """Resolve a path to a Bronze table and a date, or None if it is not a table or partition.

    A partition path resolves to its own date, and a table root resolves to ``day``.
    """
    if match := re.fullmatch(r"(?:(.*)/)?extract_date=([0-9-]+)/*", path):
        return BronzeTable(spark, "." if match[1] is None else match[1]), as_date(
            match[2]
        )
    bronze = BronzeTable(spark, path)
    return (bronze, day) if bronze.dates() else None


def read_standalone_lines(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Read a file or folder outside any table as lines for ``day``, with the same file checks."""
    _data_file_names(path, files.list_folder(spark, path))
    line = F.col("value").alias("line")
    return spark.read.text(path).select(line, date_literal(day).alias("extract_date"))


def _data_file_names(folder: str, names: Iterable[str]) -> list[str]:
    if "_temporary" in names:
        raise UnreadableExtractError(f"A write into {folder} has not ended")
    visible_names = [name for name in names if not files.is_hidden(name)]
    if invalid_names := [
        name for name in visible_names if not _DATA_FILE_PATTERN.fullmatch(name)
    ]:
        raise UnreadableExtractError(
            f"Not JSON files, in {folder}: {', '.join(invalid_names)}"
        )
    return visible_names


def _parse_file_name(name: str) -> tuple[str | None, int | None]:
    """Parse the landing ID and file number from a file name, or return ``(None, None)``."""
    match = re.match(_TRACKED_FILE_PATTERN, name)
    return (match[1], int(match[2])) if match else (None, None)


def _file_numbers_by_landing(names: Iterable[str]) -> dict[str, set[int]]:
    """Group the file numbers found in ``names`` by landing ID."""
    file_numbers = defaultdict(set)
    for landing, file_no in map(_parse_file_name, names):
        file_numbers[landing].add(file_no)
    return file_numbers


def _manifests_by_landing(names: Iterable[str]) -> dict[str, str]:
    """Map each landing ID to its manifest name."""
    return {name.split("-")[1]: name for name in names if name.startswith(_MANIFEST)}


def _manifest_file_count(manifest: str) -> int:
    return int(manifest.rpartition("-")[2])


def _find_incomplete_landings(names: Iterable[str]) -> dict[str, set[int]]:
    """Map each landing with lost files to the numbers of its present or tombstoned files."""
    known_numbers = _file_numbers_by_landing(
        name.removeprefix(_RETIRED) for name in names
    )
    return {
        landing: known_numbers[landing]
        for landing, manifest in _manifests_by_landing(names).items()
        if len(known_numbers[landing]) < _manifest_file_count(manifest)
    }


def _sanitize_line() -> Column:
    """Return the ``line`` column with line breaks replaced by tabs.

    An embedded line break would split the record. Tabs preserve JSON semantics: like line breaks,
    they are whitespace between values and invalid inside strings.
    """
    line = F.col("line")
    has_line_break = line.contains("\n") | line.contains("\r")
    return (
        F.when(has_line_break, F.translate(line, "\r\n", "\t\t"))
        .otherwise(line)
        .alias("line")
    )
