"""Read and write source table dumps: UTF-8 CSV files with a header, in database export format.

An unquoted empty field is null and a quoted one is an empty string. Embedded quotes are doubled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from formbook.schemas import SCHEMAS

MALFORMED_COLUMN = "malformed_record"
RECORDS_PER_FILE = 100_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    "enforceSchema": False,
    "multiLine": True,
    # Spark reads empty strings as null by default. Use a sentinel: database text never contains NUL.
    "nullValue": "\x00null\x00",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": MALFORMED_COLUMN,
}


def read_dump(
    spark: SparkSession, path: str, table_name: str, line_sep: str = "\n"
) -> DataFrame:
    """Read a CSV dump of the given table, adding a ``malformed_record`` column.

    That column holds the raw text of a record with the wrong number of fields and is null
    otherwise. A file whose header differs from the declared schema fails the read. Fields may span
    lines, so each file is read by one task: a large table should be dumped as many files.
    """
    schema = StructType(
        [*SCHEMAS[table_name], StructField(MALFORMED_COLUMN, StringType())]
    )
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **_READ_OPTIONS, lineSep=line_sep)
        .csv(path)
    )


def write_dump(
    df: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write a CSV dump to a new folder, ready for a database to load."""
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=records_per_file
    ).csv(path)
