"""Readers and writers for readings files and published results.

Every path may use any Hadoop-compatible scheme (hdfs://, s3a://, file:).
CSV is written and read with settings that keep values exactly: white space
at either end, quotes, separators, line breaks, the empty string as distinct
from NULL, and timestamps to the microsecond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Avro ships as a separate Spark module; its class name resolves whenever the
# module is on the classpath, with or without the short name registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

SUPPORTED_FORMATS = ("csv", "avro", "parquet")

MICROS_NTZ = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": MICROS_NTZ,
    "encoding": "UTF-8",
}

# On read, an unquoted empty field is NULL and a quoted one ("") the empty
# string; the NUL sentinel keeps Spark from folding the second into the first.
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}

JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def spark_format(fmt: str) -> str:
    """Spark data source name for a storage format; unknown formats raise ValueError."""
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; supported formats are {', '.join(SUPPORTED_FORMATS)}")
    return AVRO_FORMAT if fmt == "avro" else fmt


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = True) -> DataFrame:
    """CSV with a header; without a schema every column is read as text, unchanged.

    Values may hold line breaks, so each file is read by one task.  For files
    known to have none, ``line_breaks=False`` lets several tasks share a large file.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(line_breaks).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def read_avro(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Avro container files with their stored field names and types."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet with its stored schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format("parquet").load(path)


def read_format(spark: SparkSession, path: str | list[str], fmt: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a path, or several, as one of the supported storage formats."""
    spark_format(fmt)
    return {"csv": read_csv, "avro": read_avro, "parquet": read_parquet}[fmt](spark, path, schema)


def extension_of(path: str) -> str | None:
    """Text after the last '.' of a path, or None when it has none."""
    return path.rsplit(".", 1)[1] if "." in path else None


def landed_format(path: str) -> str:
    """The storage format that a path's extension names; any other extension raises ValueError."""
    ext = extension_of(path)
    if ext not in SUPPORTED_FORMATS:
        raise ValueError(
            f"cannot read {path!r}: extension {ext!r} is not one of the supported formats "
            f"{', '.join(SUPPORTED_FORMATS)}"
        )
    return ext


def read_landed(
    spark: SparkSession, path: str, schema: T.StructType | None = None, root: str | None = None
) -> DataFrame:
    """Read a landed file, picking the reader from the text after its last dot.

    `path` is resolved under `root` when one is given (for example
    ``hdfs://namenode:8020/data``).  Anything but exactly 'csv', 'avro' or
    'parquet' raises a ValueError that names the supported formats.
    """
    if root is not None:
        path = f"{root.rstrip('/')}/{path.lstrip('/')}"
    return read_format(spark, path, landed_format(path), schema)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    single_file: bool = False,
    order_by: list | tuple | None = None,
    partition_by: list | tuple | None = None,
    max_rows_per_file: int | None = None,
    compression: str | None = None,
) -> None:
    """Write CSV with a header to a folder, replacing what was there by default.

    `single_file` writes exactly one data file, in `order_by` order when given;
    use it only for small results, since one task writes every row.
    """
    out = df
    if single_file:
        out = out.coalesce(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    writer = out.write.mode(mode).options(**CSV_WRITE_OPTIONS)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_rows_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def write_format(
    df: DataFrame,
    path: str,
    fmt: str,
    mode: str = "overwrite",
    partition_by: list | tuple | None = None,
    max_rows_per_file: int | None = None,
    compression: str | None = None,
) -> None:
    """Write one of the supported storage formats; CSV gets a header."""
    if fmt == "csv":
        write_csv(df, path, mode, partition_by=partition_by, max_rows_per_file=max_rows_per_file, compression=compression)
        return
    writer = df.write.mode(mode).format(spark_format(fmt))
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_rows_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.save(path)


# Document collections ------------------------------------------------------------------------


def collection_path(root: str, database: str, collection: str) -> str:
    return f"{root.rstrip('/')}/{database}/{collection}"


def write_documents(
    df: DataFrame,
    collection: str,
    root: str | None = None,
    database: str = "spark",
    mode: str = "overwrite",
    fmt: str = "json",
    options: dict[str, str] | None = None,
) -> None:
    """Write each row as one document of `collection`, overwriting by default or appending.

    With ``fmt="json"`` the collection is a folder of JSON Lines under
    ``<root>/<database>/<collection>``.  Any other format is handed the
    database and collection as options, which is how document-store
    connectors (for example ``"mongodb"``) take them.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', got {mode!r}")
    if fmt == "json":
        if root is None:
            raise ValueError("a root folder is needed for JSON document collections")
        df.write.mode(mode).options(**JSON_OPTIONS).json(collection_path(root, database, collection))
        return
    df.write.format(fmt).mode(mode).options(database=database, collection=collection, **(options or {})).save()


def read_documents(
    spark: SparkSession,
    collection: str,
    schema: T.StructType,
    root: str,
    database: str = "spark",
) -> DataFrame:
    """Read back a JSON Lines document collection with the given schema."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(collection_path(root, database, collection))


def read_delivered_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Readings CSV files with the provider's headers, every value kept as text,
    each column renamed from its header to the library's own name.

    ``line_breaks=False`` splits large files, as in `read_csv`."""
    from pyspark.sql import functions as F

    from gridlens import schema as S

    by_header = {header: name for name, header in S.CSV_TEXT_COLUMNS.items()}
    df = read_csv(spark, path, line_breaks=line_breaks)
    return df.select(*[F.col(f"`{h}`").alias(by_header.get(h, h)) for h in df.columns])
