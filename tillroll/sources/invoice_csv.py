"""Read folders of Latin-1 invoice CSV files whose headers vary between files.

Spark's CSV source applies one header to all files and cannot number records. The files are therefore read as text
lines, which keeps large files splittable across tasks, and each line is parsed against its own file's header.
"""

import re
from collections.abc import Collection, Mapping
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bit_xor,
    btrim,
    col,
    concat,
    concat_ws,
    count,
    decode,
    first,
    format_string,
    get,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    translate,
    url_decode,
    when,
    xxhash64,
)

from tillroll.operators.ordering import with_running_total
from tillroll.schemas import LINE_FIELDS
from tillroll.session import session_settings
from tillroll.sources.location import Location
from tillroll.sources.scratch import materialize

ENCODING = "ISO-8859-1"
CSV_FILES = "*.[cC][sS][vV]"

# Placeholder strings in exports that are parsed as null.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_TEXT_OPTIONS = {
    "lineSep": "\n",
    "pathGlobFilter": CSV_FILES,
    "recursiveFileLookup": "true",
}
# Spark's default file open cost of 4 MB would produce one task and one output file per 32 small input files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": str(64 * 2**10)}
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def file_id(file_name: Column | str) -> Column:
    """Extract the delivery number from a `<number>.csv` file name, or return null for any other name."""
    return regexp_extract(file_name, r"(?:\A|/)(-?[0-9]+)\.[^./]+\z", 1).try_cast(
        "long"
    )


def file_sort_keys() -> list[Column]:
    """Return keys that sort files by subfolder, then numeric file ID (non-numeric names first), then name."""
    return [
        regexp_replace("file_name", r"[^/]*\z", ""),
        file_id("file_name"),
        col("file_name"),
    ]


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list CSV files, including empty ones, as `file_path` and `file_name` (relative to `folder`)."""
    input_files = (
        spark.read.options(**_TEXT_OPTIONS)
        .text(_require_folder(spark, folder))
        .inputFiles()
    )
    paths_df = spark.createDataFrame(
        pa.table({"file_path": pa.array(input_files, pa.string())})
    )
    normalized_df = paths_df.select(
        regexp_replace("file_path", r"\A([^:]+:)///", "$1/").alias("file_path")
    )
    return normalized_df.withColumn(
        "file_name", _relative_file_name(lit(_folder_depth(spark, folder)))
    )


def with_digests(files_df: DataFrame, folder: str, paths: Collection[str]) -> DataFrame:
    """Add a `digest` content hash for the files at `paths`. Byte-identical files have the same digest.

    The digest combines the file size with a 128-bit hash of every line and its line number. Files of any size can
    therefore be hashed across tasks, and the result is independent of split boundaries.
    """
    hashes = (xxhash64(lit(half), "value").alias(half) for half in ("high", "low"))
    lines_df = _read_text(files_df.sparkSession, folder, paths).select(
        *_file_split_columns(), "_metadata.file_size", *hashes
    )
    lines_df = _materialize_with_serial_ids(lines_df)
    splits_df = _aggregate_splits(lines_df).select(
        "file_path", "split", _line_offset().alias("offset")
    )
    checksums = (
        F.hex(bit_xor(xxhash64(half, col("serial") + col("offset"))))
        for half in ("high", "low")
    )
    by_file = lines_df.join(materialize(splits_df), ["file_path", "split"]).groupBy(
        "file_path"
    )
    digests_df = by_file.agg(
        concat_ws("-", F.max("file_size"), *checksums).alias("digest")
    )
    return files_df.join(digests_df, "file_path", "left").fillna("0", ["digest"])


def read_lines(
    spark: SparkSession, folder: str, paths: Collection[str] | None = None
) -> DataFrame:
    """Read non-empty lines for `parse_records` from the folder's CSV files, or only from `paths` if given."""
    return _decode_lines(_read_text(spark, folder, paths), _folder_depth(spark, folder))


def stream_lines(
    spark: SparkSession, folder: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream non-empty lines from the folder's CSV files. Each micro-batch contains whole files."""
    return _decode_lines(
        spark.readStream.options(**_TEXT_OPTIONS, **options).text(folder),
        _folder_depth(spark, folder),
    )


def parse_records(lines_df: DataFrame, with_row_id: bool = False) -> DataFrame:
    """Parse lines into records with `file_name`, `file_id`, `record_no`, eight string fields and the raw `line`.

    Short records are padded with nulls. `is_malformed` flags records with more fields than their header.
    `with_row_id` adds a unique `row_id` that increases across files in delivery order.
    """
    # Tokenize and materialize once so that all downstream steps see the same fields, file splits and serial IDs.
    fields_df = lines_df.withColumn("fields", _split_fields(col("line"))).drop("line")
    materialized_df = _materialize_with_serial_ids(
        fields_df.withColumn("n_fields", size("fields"))
    )
    joined_df = materialized_df.join(
        materialize(_split_layout(materialized_df, with_row_id)), ["file_path", "split"]
    )
    offset_cols = {"record_no": "record_offset"} | (
        {"row_id": "row_offset"} if with_row_id else {}
    )
    return joined_df.filter(col("serial") + col("record_offset") > 0).select(
        "file_name",
        "file_id",
        *(
            (col("serial") + col(offset)).alias(name)
            for name, offset in offset_cols.items()
        ),
        *(
            _nullify_missing(_unquote(get("fields", col(f"{name}_index")))).alias(name)
            for name in LINE_FIELDS
        ),
        (col("n_fields") > col("width")).alias("is_malformed"),
        array_join("fields", ",").alias("line"),
    )


def filter_well_formed(records_df: DataFrame) -> DataFrame:
    """Filter out malformed records and drop the diagnostic columns before cleaning."""
    return records_df.filter(~col("is_malformed")).drop("is_malformed", "line")


def _require_folder(spark: SparkSession, folder: str) -> str:
    if not Location(spark, folder).exists():
        raise FileNotFoundError(f"no folder of invoice CSV files at {folder}")
    return folder


def _read_text(
    spark: SparkSession, folder: str, paths: Collection[str] | None
) -> DataFrame:
    reader = spark.read.options(**_TEXT_OPTIONS)
    if paths is None:
        return reader.text(_require_folder(spark, folder))
    # Explicit paths avoid listing the whole folder per batch. Spark lists URLs but reads globs, so decode and escape.
    patterns = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path)) for path in paths]
    n_cores = str(spark.sparkContext.defaultParallelism)
    with session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_cores}
    ):
        return reader.text(patterns)


def _materialize_with_serial_ids(lines_df: DataFrame) -> DataFrame:
    with session_settings(lines_df.sparkSession, _SMALL_FILE_SETTINGS):
        return materialize(lines_df.withColumn("serial", monotonically_increasing_id()))


def _folder_depth(spark: SparkSession, folder: str) -> int:
    return len(re.findall("[^/]+", Location(spark, folder).uri))


def _relative_file_name(folder_depth: Column) -> Column:
    relative_path = regexp_replace(
        "file_path", format_string(r"\A([^/]+/+){%d}", folder_depth), ""
    )
    return url_decode(replace(relative_path, lit("+"), lit("%2B")))


def _file_split_columns() -> list[Column]:
    return [
        col("_metadata.file_path"),
        col("_metadata.file_block_start").alias("split"),
    ]


def _decode_lines(text_df: DataFrame, folder_depth: int) -> DataFrame:
    line = decode(col("value").cast("binary"), ENCODING)
    stripped_line = when(
        col("value").endswith("\r"), left(line, octet_length("value") - 1)
    ).otherwise(line)
    non_empty_df = text_df.filter(~col("value").isin("", "\r"))
    return non_empty_df.select(
        *_file_split_columns(),
        lit(folder_depth).alias("folder_depth"),
        stripped_line.alias("line"),
    )


def _aggregate_splits(lines_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    base_aggs = count("*").alias("n_lines"), (F.max("serial") + 1).alias("past_last")
    return lines_df.groupBy("file_path", "split").agg(*base_aggs, *extra_aggs)


def _line_offset() -> Column:
    """Return the offset that converts a split's serial IDs to zero-based line numbers within the file."""
    return F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split")
    ) - col("past_last")


def _split_layout(lines_df: DataFrame, with_row_id: bool) -> DataFrame:
    """Return each file split's header field indexes and the offsets from serial IDs to record numbers and row IDs."""
    file_name = _relative_file_name(F.max("folder_depth")).alias("file_name")
    splits_df = _aggregate_splits(
        lines_df, file_name, min_by("fields", "serial").alias("top")
    )
    if with_row_id:
        splits_df = with_running_total(
            splits_df, [*file_sort_keys(), "split"], "n_lines"
        )
        splits_df = splits_df.withColumn(
            "row_offset", col("running_total") - col("past_last")
        )

    def normalize_column_name(field: Column) -> Column:
        return translate(lower(btrim(_unquote(field), lit(" \t"))), " ", "_")

    def find_field_index(name: str) -> Column:
        matches = transform(
            "header", lambda column_name: column_name.isin(name, name.replace("_", ""))
        )
        return (array_position(matches, True) - 1).cast("int")

    header = first("top").over(Window.partitionBy("file_path").orderBy("split"))
    return (
        splits_df.withColumns({"record_offset": _line_offset(), "top": header})
        .withColumn("header", transform("top", normalize_column_name))
        .withColumns({"file_id": file_id("file_name"), "width": size("header")})
        .withColumns({f"{name}_index": find_field_index(name) for name in LINE_FIELDS})
        .drop("top", "header")
    )


def _split_fields(line: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_FIELD_PATTERN)
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def _nullify_missing(value: Column) -> Column:
    return when(~value.isin(*MISSING_VALUES), value)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
