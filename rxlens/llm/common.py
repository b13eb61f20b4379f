"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens import workspace

WHITE_SPACE = " \t\n\x0b\f\r"

# Byte map that lower-cases A-Z, keeps digits and every non-ASCII byte, and blanks the rest,
# so that bytes.split() yields the words of a UTF-8 text.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words (runs of letters, digits and non-ASCII characters) of a UTF-8 text; null has none."""
    return text.translate(WORD_BYTES).split() if text else []


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Cuts lineage: later steps read the files, whichever executors were lost since.
    """
    spark = df.sparkSession
    path = f"{workspace.run_folder(spark, job)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it.

    A lambda that refers to an outer expression would evaluate it again for every element.
    """
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other character unchanged."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )


def text_key() -> Column:
    """Hash of the text, which with doc_id tells rows apart that repeat an id."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
