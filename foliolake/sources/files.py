"""Read and write JSON Lines, and read directories of binary files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, substring_index
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from foliolake.runtime import estimate_size_bytes

FILE_BYTES_PER_TASK = 32 * 2**20


def write_jsonl(df: DataFrame, path: str, raw_column: str | None = None) -> None:
    """Write ``df`` to a new directory as JSON Lines. If ``raw_column`` is set, write its JSON strings instead."""
    if raw_column:
        df.select(raw_column).write.text(path)
    else:
        df.write.json(path)


def _disambiguate_field_names(data_type: DataType) -> DataType:
    """Add numeric suffixes to field names that differ only in case.

    The variant that sorts last (lowercase sorts after uppercase) keeps its name.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(_disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    reserved = {name.lower() for name in data_type.names}
    assigned = set()
    names = {}
    for name in sorted(data_type.names, reverse=True):
        names[name], suffix = name, 1
        while names[name].lower() in assigned or (
            suffix > 1 and names[name].lower() in reserved
        ):
            suffix += 1
            names[name] = f"{name}_{suffix}"
        assigned.add(names[name].lower())
    return StructType(
        [
            StructField(names[field.name], _disambiguate_field_names(field.dataType))
            for field in data_type
        ]
    )


def read_jsonl(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines with ``schema``, or infer the schema from all records.

    Fields with mixed types are read as strings. Spark rejects field names that differ only in case, so these
    get a numeric suffix, such as ``Status_2``.
    """
    try:
        return spark.read.json(path, schema=schema)
    except AnalysisException as error:
        if schema is not None or error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", True)
    inferred_schema = case_sensitive_spark.read.json(path).schema
    record = from_json("value", inferred_schema).cast(
        _disambiguate_field_names(inferred_schema)
    )
    return spark.read.text(path).select(record.alias("record")).select("record.*")


def read_files(
    spark: SparkSession, directory: str, pattern: str = "*.pdf"
) -> DataFrame:
    """Return the ``file_name`` and binary ``content`` of each file in ``directory`` that matches ``pattern``."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
    )
    # Spark packs only about 32 files into a partition however small they are, so small files create too many tasks.
    min_partitions = 16 * spark.sparkContext.defaultParallelism
    files_df = files_df.coalesce(
        max(min_partitions, estimate_size_bytes(files_df) // FILE_BYTES_PER_TASK)
    )
    return files_df.select(
        substring_index("path", "/", -1).alias("file_name"), "content"
    )
