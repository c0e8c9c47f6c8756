"""JSON Lines records: parsing with a fixed schema, validation, ordered split reads.

Raw exports arrive as JSON Lines shards.  Lines are parsed with an explicit
schema (never inferred, which would cost an extra pass over the data and let a
single odd line change the column types).  A line that is not a JSON object is
kept as an all-null record with the bad line attached, so it is counted and can
be set aside instead of silently vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.functions.text import is_blank
from corpusmill.operators.order import with_position

RECORD_FIELDS = ("id", "text", "created")
RECORD_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RECORD_FIELDS])
CORRUPT = "corrupt"
BAD_RECORD, LINE_HASH = "__bad_record", "__line_hash"
LINES_PER_BLOCK = 100_000
FILE_ORDER = ("file", "block_start", "line_order")


def strict_record(line: str | Column, schema: T.StructType) -> Column:
    """The one JSON object on a line, or null if the line is anything else.

    The line is read as the first element of an array whose second is the line's hash.
    Only a line that is one whole value leaves both in their places: text after the
    object, a second object or a stray bracket counts as malformed, as do single quotes
    and NaN.
    """
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": BAD_RECORD,
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    own = [T.StructField(name, T.StringType()) for name in (BAD_RECORD, LINE_HASH)]
    line_hash = F.xxhash64(line).cast("string")
    wrapped = F.concat(F.lit("["), line, F.lit(f',{{"{LINE_HASH}":"'), line_hash, F.lit('"}]'))
    records = F.from_json(wrapped, T.ArrayType(T.StructType([*schema.fields, *own])), options)
    record, last = F.get(records, F.lit(0)), F.get(records, F.lit(1))
    return F.when((F.size(records) == 2) & record[BAD_RECORD].isNull() & (last[LINE_HASH] == line_hash), record)


def parse_json_records(
    lines: DataFrame,
    line: str = "line",
    keep: tuple[str, ...] = ("file", "line_no"),
    schema: T.StructType = RECORD_SCHEMA,
) -> DataFrame:
    """Parse one JSON object per line into the schema's fields plus ``corrupt``.

    Empty or white-space-only lines are not records.  A numeric value read into a
    string field keeps its JSON text (``2`` becomes ``"2"``); escapes are decoded;
    other keys are ignored.  For a line that is not a JSON object every field is
    null and ``corrupt`` holds the line.
    """
    parsed = lines.filter(~is_blank(line, "unicode")).select(
        *keep, F.col(line), strict_record(F.col(line), schema).alias("_j")
    )
    bad = F.col("_j").isNull()
    fields = [F.col(f"_j.{f.name}").alias(f.name) for f in schema.fields]
    return parsed.select(*keep, *fields, F.when(bad, F.col(line)).alias(CORRUPT))


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Read JSON Lines files with an explicit schema; malformed lines become null records.

    Each record carries the file it came from.  Blank lines are skipped by the
    reader.
    """
    lines = spark.read.option("lineSep", "\n").text(path).withColumn("file", F.col("_metadata.file_path"))
    records = parse_json_records(lines, "value", ("file",), schema)
    return records.select(*[f.name for f in schema.fields], CORRUPT, "file")


def line_problem(line: str = "line") -> Column:
    """Why a raw line cannot feed training, or null when it can.

    ``malformed``: not a JSON object; ``missing_text``: no ``text`` key, or a text
    that is JSON null or not a string; ``blank_text``: empty or white-space text.
    The line is parsed once, with ``text`` read as a variant so that its JSON
    type can be told apart from its value.
    """
    record = strict_record(F.col(line), T.StructType([T.StructField("text", T.VariantType())]))
    malformed = record.isNull()
    text_kind = F.schema_of_variant(record["text"])
    missing = record["text"].isNull() | text_kind.isNull() | (text_kind != F.lit("STRING"))
    text = F.try_variant_get(record["text"], "$", "string")
    return (
        F.when(malformed, F.lit("malformed"))
        .when(missing, F.lit("missing_text"))
        .when(is_blank(text, "unicode"), F.lit("blank_text"))
    )


def classify_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Every non-blank line with its ``reason`` (null for a usable record)."""
    return lines.filter(~is_blank(line, "unicode")).select(*keep, line, line_problem(line).alias("reason"))


def split_of(file: str = "file") -> Column:
    """The split a shard belongs to: the first folder of its relative path."""
    return F.when(F.instr(F.col(file), "/") > 0, F.substring_index(F.col(file), "/", 1))


def read_corpus_split(
    lines: DataFrame,
    split: str = "train",
    line: str = "line",
    file: str = "file",
    line_no: str = "line_no",
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Records of one split with a gap-free position ordered by file path, then line number.

    Positions are computed per block of ``lines_per_block`` lines of one file, so
    no task orders more than one block and only the block totals are prefix-summed.
    """
    records = parse_json_records(lines.filter(split_of(file) == F.lit(split)), line, (file, line_no))
    block = F.struct(F.col(file), F.floor(F.col(line_no) / F.lit(lines_per_block)).alias("block"))
    positioned = with_position(records, [file, line_no], bucket=block)
    return positioned.select("pos", file, line_no, "id", "text", "created")


def write_quarantine(classified: DataFrame, out: str) -> dict:
    """Write usable and quarantined lines apart, and their counts per reason.

    ``<out>/classified/outcome=<reason or usable>/`` holds the lines with their
    reason; ``<out>/counts/`` one row per outcome.  Returns the counts.
    """
    outcome = F.coalesce(F.col("reason"), F.lit("usable"))
    classified.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(
        f"{out}/classified"
    )
    spark = classified.sparkSession
    stored = spark.read.schema(f"{classified.schema.toDDL()}, outcome string").parquet(f"{out}/classified")
    counts = stored.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))
    counts.coalesce(1).write.mode("errorifexists").json(f"{out}/counts")
    return {row["outcome"]: int(row["lines"]) for row in spark.read.schema("outcome string, lines long").json(f"{out}/counts").collect()}


def read_corpus_files(
    spark: SparkSession, root: str, split: str = "train", fmt: str = "json"
) -> DataFrame:
    """Records of one split read from shard files under ``<root>/<split>/``, in a stable, gap-free order.

    Records are ordered by file path, then by their place in the file.  For JSON
    Lines the reader gives each line the start offset of its file block and a
    per-task increasing id, taken directly on the scan; blank lines are skipped
    and a line that is not a JSON object gives a null record with the line in
    ``corrupt``.  For Parquet the file's own row index is used.
    """
    folder = f"{root.rstrip('/')}/{split}"
    if fmt == "parquet":
        rows = spark.read.option("recursiveFileLookup", "true").parquet(folder)
        records = rows.select(
            F.col("_metadata.file_path").alias("file"),
            F.lit(0).cast("long").alias("block_start"),
            F.col("_metadata.row_index").alias("line_order"),
            *[F.col(f).cast("string").alias(f) for f in RECORD_FIELDS],
            F.lit(None).cast("string").alias(CORRUPT),
        )
    elif fmt == "json":
        records = scan_records(spark, folder)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return number_records(records).select("pos", "file", "id", "text", "created", CORRUPT)


def scan_records(spark: SparkSession, folder: str, first_file: str | None = None, last_file: str | None = None) -> DataFrame:
    """Records of all JSON Lines files under ``folder``, with :data:`FILE_ORDER` giving their order.

    With ``first_file`` and ``last_file`` only the files from one to the other, by path, are read.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    if first_file is not None:
        lines = lines.filter(F.col("_metadata.file_path").between(first_file, last_file))
    ordered = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_order"),
        F.col("value").alias("line"),
    )
    return parse_json_records(ordered, "line", FILE_ORDER)


def number_records(records: DataFrame, out: str = "pos") -> DataFrame:
    """``records`` of :func:`scan_records` with their gap-free position over all files."""
    bucket = F.struct(F.col("file"), F.col("block_start"))
    return with_position(records, list(FILE_ORDER), out, bucket=bucket)
