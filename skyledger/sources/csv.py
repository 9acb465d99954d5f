"""The agency's semicolon-delimited CSV files: write and read with declared schemas.

Fields holding the delimiter, a quote or a line break are quoted; a null is an
empty field. Reading checks the header against the declared columns and fails
on any field that does not parse as its declared type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write ``df`` as ';'-delimited text files with a header line.

    ``options`` override the defaults above, e.g. ``nullValue="NA"``. With
    ``compression="gzip"`` the files take a fraction of the disk, but each is then
    read by one task.
    """
    df.write.mode("errorifexists").options(**{**CSV_OPTIONS, **options}).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Read ';'-delimited files under ``schema``; a wrong header or bad number raises.

    Only empty fields are null by default; pass ``nullValue`` to treat another
    marker (such as ``NA``) as missing.
    """
    return (spark.read.schema(schema).options(**{**CSV_OPTIONS, **options})
            .option("enforceSchema", "false").option("mode", "FAILFAST").csv(path))
