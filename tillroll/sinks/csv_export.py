"""CSV exports that follow RFC 4180 and round-trip losslessly.

Nulls are written as empty fields and empty strings as ``""``. Quotes are escaped by doubling,
backslashes are literal, and leading and trailing whitespace is preserved.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sinks.folders import check_safe_to_overwrite

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as CSV, overwriting any previous export, and read it back.

    Fails without overwriting if the folder contains anything other than a previous export.
    """
    spark = df.sparkSession
    check_safe_to_overwrite(spark, folder, "csv")
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, nullValue="", emptyValue='""'
    ).csv(folder)
    return read_csv_export(spark, folder, df.schema)


def read_csv_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export with the given schema; fail if a file's header does not match it."""
    # With the default nullValue, Spark also reads "" as null. Empty fields are always null, so a
    # random sentinel that matches no real value keeps nulls and empty strings distinct.
    options = {"nullValue": uuid.uuid4().hex, "multiLine": True, "enforceSchema": False}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(folder)
