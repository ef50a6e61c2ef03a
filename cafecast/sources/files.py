"""Stage files at the edges: the pipe-delimited sales export and comma-delimited stage files.

Exports are read with an all-text schema, so typing and validation stay in the
cleansing operators.  Each row gets ``_seq``, its position in the export:
(file path, start of the file split, row index within the split), captured at
the scan before any shuffle, which orders rows as the file does.

Every text survives both trips, with the delimiter, quotes, backslashes, line breaks and white space in
it; an empty field and a missing one are both null.  As a record may run over several lines, a task reads
a whole file: exports should come, and are written here, as several files of moderate size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cafecast.operators.quality import SALE_COLUMNS

_ROW_BITS = 33
_RECORDS_PER_FILE = 1_000_000
_CSV = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "emptyValue": "", "nullValue": "",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd"}


def read_sales_export(spark: SparkSession, path: str, sep: str = "|", numbered: bool = False) -> DataFrame:
    """The sales export as text columns plus ``_seq``, its file order.

    A ``numbered`` export begins with a ``line_no`` column, which is kept.
    """
    names = ["line_no"] * numbered + SALE_COLUMNS
    schema = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in names)
    df = read_stage_csv(spark, path, schema, sep)
    row_in_split = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    seq = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                   row_in_split.alias("row"))
    return df.select(seq.alias("_seq"), *names)


def read_stage_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",") -> DataFrame:
    """A typed stage file with a header (dates as ``yyyy-MM-dd``)."""
    return spark.read.schema(schema).options(**_CSV, sep=sep, multiLine="true").csv(path)


def write_stage_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite a stage folder with CSV parts, header included.

    Fields are quoted where they need it; all of them are if a line may be blank or begin with text, which
    a reader could take for no line or for a comment.
    """
    plain = len(df.columns) > 1 and isinstance(df.schema[0].dataType, T.NumericType)
    df.write.mode("overwrite").options(**_CSV, sep=sep, quoteAll=str(not plain).lower(), maxRecordsPerFile=_RECORDS_PER_FILE).csv(path)


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int = 8,
                    properties: dict[str, str] | None = None, fetch_size: int = 1000) -> DataFrame:
    """A whole database table, read in ``partitions`` parallel ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()
