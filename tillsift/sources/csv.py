"""Strict CSV parsing into string columns, with no trimming, type inference or repair.

Files must be UTF-8. Lines are split on LF, and one trailing CR is stripped. Line 1 must be exactly
the column names joined by commas. Every later non-empty line is a record with one field per column.
A field either contains no double quotes or is fully quoted, with inner quotes escaped by doubling.
An unquoted empty field is null.

Spark's CSV reader cannot enforce this format: it ignores header case and byte order marks, repairs
stray quotes, replaces invalid bytes, and misses short records after column pruning. Files are
therefore read as lines, which are validated against a regex.

The input is either a path or a DataFrame of `file_name` and `content`. In both cases, large files
are split into chunks at line boundaries and processed in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    concat,
    count,
    count_if,
    encode,
    explode,
    expr,
    format_string,
    is_valid_utf8,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tillsift.operators.frames import union_all
from tillsift.sources.folders import (
    ListedFile,
    get_escaped_paths,
    file_metadata_columns,
    list_files,
    read_whole_files,
)

OK = "ok"
UNREADABLE = "unreadable"
BAD_HEADER = "bad_header"
MALFORMED = "malformed"

# Approximate chunk size. Each chunk is processed by a single task.
PIECE_BYTES = 1 << 20

# Files above this size are read as input splits rather than by a single task.
WHOLE_FILE_BYTES = 1 << 28

_PIECE_COLUMNS = ("_offset", "checksum", "_bytes")
_USUAL_LINE_BYTES = 1 << 14

# The text reader strips the byte order mark, so detect it from the file size: the difference is
# three bytes, or two if the last line has no LF.
_HAS_BYTE_ORDER_MARK = "max(size) - sum(line_bytes) IN (2, 3)"

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_FILES_NAMED_IN_ERROR = 10


class UnsoundCsv(ValueError):
    """Raised when a load has no files or contains a file that is not in the expected format."""


def check_csv_header(files: DataFrame, schema: StructType) -> DataFrame:
    """Return each file's `status` based on its first line only: ok, unreadable or bad_header."""
    return files.select(
        "file_name", _header_status(col("content"), schema).alias("status")
    )


def inspect_csv(files: DataFrame, schema: StructType) -> DataFrame:
    """Return each file's passthrough columns, SHA-256 `checksum`, profile metrics and `status`.

    The status is the first that applies of unreadable, bad_header, malformed and ok. Profile
    metrics are null for an unreadable file.
    """
    return inspect_csv_chunks(
        repartition_chunks(split_files_into_chunks(files)), schema
    )


def inspect_csv_chunks(chunks: DataFrame, schema: StructType) -> DataFrame:
    """Like `inspect_csv`, for files that are already split into chunks."""
    passthrough_columns = _get_passthrough_columns(chunks)
    text = col("_bytes").cast("string")
    size = length("_bytes")

    def classify_line(line: Column, line_index: Column) -> Column:
        is_valid = _is_utf8(line) & _has_expected_field_count(line, schema)
        return (
            when(~_is_record(line, line_index), "")
            .when(is_valid, OK)
            .otherwise(MALFORMED)
        )

    chunks = _with_utf8_flag(chunks).select(
        *passthrough_columns,
        "_offset",
        "checksum",
        size.alias("size"),
        (size - octet_length(_normalize_line_endings(text))).alias("crlf_lines"),
        (col("_is_utf8") & (char_length(text) == size)).alias("is_ascii"),
        (text.endswith("\n") | (size == 0)).alias("is_closed"),
        when(col("_offset") == 0, _header_status(text, schema)).alias("header"),
        transform(_split_chunk_lines(), classify_line).alias("kinds"),
    )
    chunk_stats = chunks.selectExpr(
        "* EXCEPT (kinds)",
        "array_size(kinds) - 1 - int(is_closed) AS lines",
        "array_size(array_remove(kinds, '')) AS records",
        f"array_size(kinds) - array_size(array_remove(kinds, '{MALFORMED}')) AS malformed",
        f"array_position(kinds, '{MALFORMED}') AS first_malformed",
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(*passthrough_columns).orderBy("_offset")
    )
    with_line_offsets = chunk_stats.withColumn(
        "lines_before", cumulative_lines - col("lines")
    )
    profile_exprs = [
        "max(checksum) AS checksum",
        "sum(size) AS byte_count",
        "sum(lines) AS line_count",
        "sum(crlf_lines) AS crlf_lines",
        "bool_and(is_ascii) AS is_ascii",
        "bool_and(is_closed) AND sum(size) > 0 AS ends_with_newline",
        "sum(records) AS record_count",
        "sum(malformed) AS malformed_records",
        "min(lines_before + first_malformed) FILTER (WHERE malformed > 0) AS first_malformed_line",
        f"if(max(header) = '{OK}' AND sum(malformed) > 0, '{MALFORMED}', max(header)) AS status",
    ]
    return with_line_offsets.groupBy(*passthrough_columns).agg(
        *map(expr, profile_exprs)
    )


def parse_csv_records(
    chunks: DataFrame, schema: StructType, inspected: bool = False
) -> DataFrame:
    """Parse chunks into records, each preceded by the passthrough columns and `record_position`.

    A malformed record fails the action. Validation is skipped if the files were `inspected`.
    """
    lines = _with_utf8_flag(chunks).select(
        "*", posexplode(_split_chunk_lines()).alias("_place", "line")
    )
    records = lines.filter(_is_record(col("line"), col("_place")))
    # Every line is at least one byte, so a chunk's positions stay below the next chunk's offset.
    with_positions = records.withColumn("record_position", expr("_offset + _place"))
    is_valid = _is_utf8(col("line")) & _has_expected_field_count(col("line"), schema)
    passthrough_columns = [*_get_passthrough_columns(chunks), "record_position"]
    return _fields(
        with_positions, lit(inspected) | is_valid, schema, passthrough_columns
    )


def read_raw_csv(
    spark: SparkSession, source: str | DataFrame, schema: StructType
) -> DataFrame:
    """Read all records from a set of CSV files into the schema's columns.

    Headers are validated eagerly: `UnsoundCsv` is raised if there are no files or any file is
    unreadable or has a wrong header, and `FileNotFoundError` if the path does not exist. Records
    are validated lazily: a malformed record fails the action, whichever columns are selected.
    """
    if isinstance(source, DataFrame):
        _validate_headers(check_csv_header(source, schema))
        return parse_csv_records(
            repartition_chunks(split_files_into_chunks(source)), schema
        ).select(schema.names)

    files = list_files(spark, source)
    readable_files = [file for file in files if file.size and not file.is_hidden]
    headers = check_csv_header(
        read_whole_files(spark, set(files) - set(readable_files)), schema
    )
    if not readable_files:
        _validate_headers(headers)
    header = _build_header_line(schema)
    lines = _read_lines(spark, readable_files).withColumn(
        "line", _strip_trailing_cr(col("value"))
    )
    headers = union_all([headers, _scan_headers(lines, header)])
    repeated_header_count = _validate_headers(
        headers, F.sum("strays").alias("strays")
    ).strays
    # Line numbers are not available within a split, so drop every line that matches the header,
    # then add back one row for each match after line 1, since those are data records.
    records = lines.filter(~col("line").isin("", header))
    repeated_headers = spark.range(repeated_header_count).select(
        *(lit(name) for name in schema.names)
    )
    is_valid = is_valid_utf8("line") & _has_expected_field_count(col("line"), schema)
    return _fields(records, is_valid, schema).union(repeated_headers)


def read_chunks(spark: SparkSession, files: Sequence[ListedFile]) -> DataFrame:
    """Read files of any size as chunks, in the format returned by `split_files_into_chunks`."""
    large_files = [
        file for file in files if file.size > WHOLE_FILE_BYTES and not file.is_hidden
    ]
    chunks = split_files_into_chunks(
        read_whole_files(spark, set(files) - set(large_files))
    )
    return (
        chunks.unionByName(_group_lines_into_chunks(_read_lines(spark, large_files)))
        if large_files
        else chunks
    )


def _read_lines(spark: SparkSession, files: Sequence[ListedFile]) -> DataFrame:
    """Read each line's `value` with its file metadata, split `start` and increasing ID `place`."""
    text = spark.read.text(
        get_escaped_paths(files), lineSep="\n", recursiveFileLookup=True
    )
    return text.select(
        *file_metadata_columns(),
        "value",
        col("_metadata.file_size").alias("size"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("place"),
        expr("octet_length(value) + 1 AS line_bytes"),
    )


def _group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Group the lines of files too large for one task into chunks. Line 1 is the first chunk.

    SHA-256 cannot be computed in parallel, so the checksum of such a file is derived from its size,
    its first line and sums of line hashes. The same records in a different order count as a replay.
    """
    file_keys = ["file_name", "received_at"]
    hash_sums = [
        f"sum(cast(xxhash64({seed}, value) AS decimal(20)))" for seed in (0, 1)
    ]
    first_line = "min_by(value, place) FILTER (WHERE start = 0)"
    bom = f"if({_HAS_BYTE_ORDER_MARK}, X'EFBBBF', X'')"
    checksum_inputs = ", ".join(["max(size)", first_line, *hash_sums])
    header_chunks = lines.groupBy(*file_keys).agg(
        expr("0L AS _offset"),
        expr(f"sha2(concat_ws(' ', {checksum_inputs}), 256) AS checksum"),
        expr(f"concat({bom}, binary({first_line}), X'0A') AS _bytes"),
    )
    split_window = Window.partitionBy(*file_keys, "start").orderBy("place")
    offset = col("start") + F.sum("line_bytes").over(split_window) - col("line_bytes")
    sorted_lines = "sort_array(collect_list(struct(place, value))).value"
    body_chunks = (
        lines.withColumn("offset", offset)
        .filter("offset > 0")
        .groupBy(*file_keys, "start", expr(f"offset div {PIECE_BYTES} AS piece"))
        .agg(
            expr("min(offset) AS _offset"),
            expr(rf"binary(array_join({sorted_lines}, '\n') || '\n') AS _bytes"),
        )
    )
    return union_all([header_chunks, body_chunks.drop("start", "piece")])


def _scan_headers(lines: DataFrame, header: str) -> DataFrame:
    """Return each file's header `status` and its count of repeated header lines (`strays`)."""
    first_line_id = "min(place) FILTER (WHERE start = 0)"
    first_header_id = "min(place) FILTER (WHERE start = 0 AND is_header)"
    has_valid_header = expr(
        f"{first_line_id} = {first_header_id} AND NOT {_HAS_BYTE_ORDER_MARK}"
    )
    files = lines.withColumn("is_header", col("line") == header).groupBy("file_name")
    return files.agg(
        when(has_valid_header, OK).otherwise(BAD_HEADER).alias("status"),
        expr("count_if(is_header) - 1 AS strays"),
    )


def _validate_headers(headers: DataFrame, *extra_aggs: Column) -> Row:
    """Raise if there are no files or any `status` is not ok. Return totals with `extra_aggs`."""
    is_invalid = col("status") != OK
    totals = headers.agg(
        count("*").alias("files"), count_if(is_invalid).alias("unsound"), *extra_aggs
    ).first()
    if totals.files == 0:
        raise UnsoundCsv("the load has no files")
    if totals.unsound:
        invalid_sample = (
            headers.filter(is_invalid).orderBy("file_name").take(_FILES_NAMED_IN_ERROR)
        )
        details = ", ".join(f"{row.file_name} ({row.status})" for row in invalid_sample)
        raise UnsoundCsv(
            f"{totals.unsound} of {totals.files} files cannot be loaded: {details}"
        )
    return totals


def _build_header_line(schema: StructType) -> str:
    return ",".join(schema.names)


def _header_status(content: Column, schema: StructType) -> Column:
    text = content.cast("string")
    header = _build_header_line(schema)
    header_matches = text.startswith(f"{header}\n") | text.startswith(f"{header}\r\n")
    header_matches |= text.isin(header, f"{header}\r")
    return (
        when(text.isNull(), UNREADABLE).when(header_matches, OK).otherwise(BAD_HEADER)
    )


def split_files_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file's content into chunks of whole lines (`_bytes`), keeping its other columns.

    A chunk spans from the first line boundary after its `_offset` to the first one after the next
    chunk's. Every file has a first chunk, which starts at byte 0 and holds the file's `checksum`.
    """

    def next_line_start(offset: str) -> str:
        def bytes_before_lf(substring_args: str) -> str:
            return rf"octet_length(substring_index(string(substring(content, {substring_args})), '\n', 1))"

        bounded_distance = bytes_before_lf(f"int({offset} + 1), {_USUAL_LINE_BYTES}")
        full_distance = bytes_before_lf(f"int({offset} + 1)")
        return f"""if({offset} >= length(content), length(content),
            int({offset} + 1 + if({bounded_distance} < {_USUAL_LINE_BYTES}, {bounded_distance}, {full_distance})))"""

    offsets = f"explode(sequence(0L, greatest(length(content) - 1, 0), {PIECE_BYTES})) AS _offset"
    bounds = files.selectExpr("*", offsets).selectExpr(
        "*",
        f"if(_offset = 0, 0, {next_line_start('_offset')}) AS _start",
        f"{next_line_start(f'_offset + {PIECE_BYTES}')} AS _end",
    )
    return bounds.selectExpr(
        "* EXCEPT (content, _start, _end)",
        "if(_offset = 0, sha2(content, 256), NULL) AS checksum",
        "substring(content, _start + 1, _end - _start) AS _bytes",
    )


def repartition_chunks(chunks: DataFrame) -> DataFrame:
    """Distribute each file's chunks across partitions."""
    return chunks.repartition("file_name", "_offset")


def _get_passthrough_columns(chunks: DataFrame) -> list[str]:
    return [name for name in chunks.columns if name not in _PIECE_COLUMNS]


def _with_utf8_flag(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("_is_utf8", expr("is_valid_utf8(string(_bytes))"))


def _split_chunk_lines() -> Column:
    """Split a chunk into lines plus an empty item. An LF is appended so a final CR is stripped."""
    # Latin-1 maps every byte to a character, so invalid UTF-8 is preserved through the split.
    text = expr("if(_is_utf8, string(_bytes), decode(_bytes, 'ISO-8859-1'))")
    return split(_normalize_line_endings(concat(text, lit("\n"))), "\n")


def _is_utf8(line: Column) -> Column:
    """Check whether a line from `_split_chunk_lines` was valid UTF-8 in the source file."""
    return col("_is_utf8") | is_valid_utf8(encode(line, "ISO-8859-1").cast("string"))


def _is_record(line: Column, line_index: Column) -> Column:
    return ((col("_offset") > 0) | (line_index > 0)) & (line != "")


def _normalize_line_endings(text: Column) -> Column:
    return replace(text, lit("\r\n"), lit("\n"))


def _strip_trailing_cr(line: Column) -> Column:
    stripped = substring(line.cast("binary"), 1, octet_length(line) - 1).cast("string")
    return when(line.endswith("\r"), stripped).otherwise(line)


def _has_expected_field_count(line: Column, schema: StructType) -> Column:
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    matches_pattern = line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{len(schema) - 1}}}\z")
    return when(line.contains('"'), matches_pattern).otherwise(
        comma_count == len(schema) - 1
    )


def _fields(
    records: DataFrame,
    is_valid: Column,
    schema: StructType,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse `line` into the schema's columns by position, keeping `passthrough_columns`."""
    line = col("line")
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    fields = when(line.contains('"'), regex_fields).otherwise(split(line, ","))
    malformed_error = raise_error(
        format_string("%s has a malformed record", "file_name")
    )
    validated_fields = when(is_valid, array(fields)).otherwise(malformed_error)
    # Validate inside a generator so that column pruning cannot remove the check.
    fields_df = records.select(
        *passthrough_columns, explode(validated_fields).alias("_fields")
    )
    parsed_df = fields_df.selectExpr(
        *passthrough_columns,
        *(f"_fields[{index}] AS {name}" for index, name in enumerate(schema.names)),
    )
    unquote_exprs = (f"""CASE WHEN startswith({name}, '"')
        THEN replace(substring({name}, 2, length({name}) - 2), '""', '"')
        WHEN {name} != '' THEN {name} END AS {name}""" for name in schema.names)
    return parsed_df.selectExpr(*passthrough_columns, *unquote_exprs)
