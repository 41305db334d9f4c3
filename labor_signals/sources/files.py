"""Read and write the staged JSON and CSV files used to exchange tables with other systems."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_CSV_ROWS_PER_FILE = 250_000


def write_json_arrays(df: DataFrame, path: str) -> None:
    """Write JSON files to a new folder, each a top-level array with one object per line.

    These files are not splittable, so each contains only one Arrow batch of rows.
    """

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document = "[\n" + ",\n".join(batch["record"].to_pylist()) + "\n]"
            yield pa.record_batch({"document": [document]})

    record_json = F.to_json(F.struct("*"), {"timestampNTZFormat": _TIME_FORMAT})
    documents_df = df.select(record_json.alias("record")).mapInArrow(
        to_json_arrays, "document string"
    )
    documents_df.write.option("maxRecordsPerFile", 1).text(path)


def read_json_arrays(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read one row per element of each file's top-level array, failing on malformed files."""
    return spark.read.schema(schema).json(
        path, multiLine=True, mode="FAILFAST", encoding="UTF-8"
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder.

    Nulls are written as unquoted empty fields and empty strings as quoted empty fields.
    """
    df.write.options(
        **_CSV_DIALECT,
        timestampNTZFormat=_TIME_FORMAT,
        maxRecordsPerFile=_CSV_ROWS_PER_FILE,
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files whose quoted fields may span lines, failing on malformed records."""
    # By default Spark also reads quoted empty fields as null. Setting nullValue to a token that
    # never occurs in the data means only unquoted empty fields become null.
    null_token = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_DIALECT, nullValue=null_token)
    return reader.csv(path, multiLine=True, mode="FAILFAST")
