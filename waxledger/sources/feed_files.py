"""Read and write feeds as UTF-8 text files with a header line and semicolon-delimited records.

Fully quoted fields may contain line breaks. Spark's multi-line CSV mode would read each file in a
single task, so this module reads files of any size in regular input splits and shuffles only the
lines of multi-line records to reassemble them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.functions import delimited
from waxledger.operators.joins import broadcast_if_small, join_on
from waxledger.operators.numbering import number_across_slices, with_row_numbers
from waxledger.runtime.folder import Folder
from waxledger.runtime.scratch import materialize, materialize_measuring
from waxledger.runtime.session import map_in_parallel
from waxledger.schema import FEEDS

FILE_ORDER_COLUMNS = ["file", "_slice", "_serial"]

_LINE_KEY = ["file", "line_no"]

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


class MalformedFeedError(ValueError):
    """Raised when a feed record has an unclosed quote or the wrong number of fields."""


def write_feed(
    df: DataFrame,
    folder: str,
    header: Sequence[str] | None = None,
    compression: str | None = None,
) -> None:
    """Write string columns to a new folder of feed files, each starting with the header.

    With a ``compression`` codec such as ``gzip``, each file is written and read by a single task.
    """
    header_line = delimited.SEPARATOR.join(header or df.columns)
    records = df.select(delimited.format_record(map(F.col, df.columns)).alias("record"))
    # Spark writes a file for the first partition even if it is empty; this row gives it a header.
    placeholder = df.sparkSession.range(1, numPartitions=1).selectExpr(
        "string(null) AS record"
    )
    is_first_row = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    text = F.concat_ws("\n", F.when(is_first_row, header_line), "record")
    writer = (
        placeholder.union(records).select(text).write.option("maxRecordsPerFile", 0)
    )
    writer.text(folder, compression=compression)


def write_feeds(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    folder: str,
    compression: str | None = None,
) -> None:
    """Write each feed to a subfolder named after it."""

    def write(name: str) -> None:
        write_feed(feeds[name], f"{folder}/{name}", compression=compression)

    map_in_parallel(spark, write, feeds)


def read_feed(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a feed file or folder into string columns, mapping fields by position.

    Headers are skipped without validation. Raises ``MalformedFeedError`` if any other record is
    malformed. Lines are materialized eagerly because a second scan might produce different splits.
    """
    return read_records(spark, path, columns).select(*columns)


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a feed like ``read_feed``, adding ``FILE_ORDER_COLUMNS`` for sorting in file order."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS _slice",
        "monotonically_increasing_id() AS _serial",
        "value AS text",
    )
    n_files = len(lines.inputFiles())
    raw_columns = [f"field_{index}" for index in range(len(columns))]
    has_parse_error = F.col("status") != delimited.OK
    lines, n_parse_errors = materialize_measuring(
        _split_records(lines, raw_columns), F.count_if(has_parse_error), dense=True
    )

    headers = (
        lines.filter("_slice = 0")
        .groupBy("file")
        .agg(F.min("_serial").alias("_serial"))
    )
    headers = broadcast_if_small(materialize(headers.drop("file")), n_files)
    records = lines.join(headers, "_serial", "left_anti")
    if n_parse_errors:
        affected_lines = _filter_to_affected_files(
            lines, records.filter(has_parse_error), n_files
        )
        records = _merge_multiline_records(records, affected_lines, raw_columns)

    # A trailing carriage return outside quotes is part of the line ending, not the last field.
    fields = [*map(F.col, raw_columns[:-1]), F.rtrim(raw_columns[-1], F.lit("\r"))]
    values = [
        delimited.field_value(field).alias(name) for field, name in zip(fields, columns)
    ]
    return records.select(*values, *FILE_ORDER_COLUMNS)


def read_feeds(
    spark: SparkSession, folder: str, file_names: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Read all six feeds from a folder.

    Each feed is read from its ``file_names`` entry if given, then from the subfolder ``NAME`` if
    it exists, and otherwise from ``NAME.csv``.
    """

    def read(name: str) -> DataFrame:
        default_file_name = name if Folder(spark, folder).has(name) else f"{name}.csv"
        file_name = (file_names or {}).get(name, default_file_name)
        return read_feed(spark, f"{folder}/{file_name}", FEEDS[name].columns)

    return dict(zip(FEEDS, map_in_parallel(spark, read, FEEDS)))


def _split_records(records: DataFrame, raw_columns: Sequence[str]) -> DataFrame:
    """Add ``status`` and the raw field columns, keeping ``text`` only for malformed records."""
    fields = {name: F.get("fields", index) for index, name in enumerate(raw_columns)}
    return (
        records.withColumn("fields", delimited.split_record(F.col("text")))
        .withColumns(
            {
                "status": delimited.record_status(F.col("fields"), len(raw_columns)),
                **fields,
            }
        )
        .withColumn("text", F.when(F.col("status") != delimited.OK, F.col("text")))
        .drop("fields")
    )


def _filter_to_affected_files(
    lines: DataFrame, records: DataFrame, n_files: int
) -> DataFrame:
    """Return all lines of the files containing ``records``. Other files need no line numbers."""
    file_key = F.xxhash64("file").alias("file_key")
    files = broadcast_if_small(
        materialize(records.select(file_key).distinct()), n_files
    )
    return (
        lines.select("*", file_key)
        .join(files, "file_key", "left_semi")
        .drop("file_key")
    )


def _merge_multiline_records(
    records: DataFrame, lines: DataFrame, raw_columns: Sequence[str]
) -> DataFrame:
    """Replace the lines of each multi-line record with the reassembled record.

    Within a file, lines with an odd number of quotes alternately open and close a multi-line
    record. Lines are validated in place, and are reassembled only if no record is malformed.
    """
    numbered_lines = number_across_slices(
        lines.withColumn("place", F.struct("_slice", "_serial")), ["file"], "line_no"
    ).filter("line_no > 1")
    odd_quote_lines = numbered_lines.filter(
        F.col("status") == delimited.OPEN_QUOTE
    ).select(*_LINE_KEY, delimited.ends_in_quoted_field(F.col("text")).alias("opens"))
    spans = (
        with_row_numbers(odd_quote_lines, ["line_no"], "n", per=["file"])
        .groupBy("file", F.expr("(n + 1) div 2"))
        .agg(
            F.min("line_no").alias("first"),
            F.expr("if(min_by(opens, line_no), max(line_no), min(line_no)) AS last"),
        )
        .select(
            "file",
            "first",
            "last",
            F.explode(F.sequence("first", "last")).alias("line_no"),
        )
    )
    spans = broadcast_if_small(*materialize_measuring(spans, F.count("*")))
    fragments, n_fragments = materialize_measuring(
        join_on(numbered_lines, spans, _LINE_KEY, "left")
        .filter(F.isnotnull("first") | (F.col("status") != delimited.OK))
        .withColumn(
            "text", F.coalesce("text", F.concat_ws(delimited.SEPARATOR, *raw_columns))
        )
        .selectExpr(
            *_LINE_KEY,
            "place",
            "text",
            "nvl(first, line_no) AS first",
            "nvl(last, line_no) AS last",
        ),
        F.count("*"),
    )
    _raise_on_malformed(fragments, len(raw_columns))

    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    reassembled = fragments.groupBy("file", "first").agg(
        F.min("place").alias("place"),
        F.array_join(sorted_lines["text"], "\n").alias("text"),
    )
    fragment_ids = broadcast_if_small(fragments.select("place._serial"), n_fragments)
    return records.join(fragment_ids, "_serial", "left_anti").unionByName(
        materialize(
            _split_records(reassembled.select("file", "place.*", "text"), raw_columns)
        )
    )


def _raise_on_malformed(fragments: DataFrame, n_fields: int) -> None:
    """Raise for the first malformed record, omitting its text because it may contain a password."""
    n_separators = delimited.separators_in_piece(
        F.col("text"), F.expr("line_no > first"), F.expr("line_no < last")
    )
    status = F.when(F.count(n_separators) < F.count("*"), delimited.OPEN_QUOTE).when(
        F.sum(n_separators) != n_fields - 1, delimited.FIELD_COUNT
    )
    malformed = fragments.groupBy("file", "first").agg(status.alias("status")).dropna()
    error = malformed.orderBy("file", "first").first()
    if error:
        raise MalformedFeedError(f"{error.file}, line {error['first']}: {error.status}")
