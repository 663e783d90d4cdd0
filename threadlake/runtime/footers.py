"""Read Parquet footer metadata without scanning any rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

_FILE_METADATA_SCHEMA = """
    file string, bytes long, footer_bytes long,
    columns array<struct<name: string, type: string, start: long, bytes: long>>
"""


def read_row_group_metadata(spark: SparkSession, file_uri: str) -> Sequence[JavaObject]:
    """Read a file's row group metadata, given its URI from `DataFrame.inputFiles`."""
    java_uri = getattr(spark._jvm, "java.net.URI")(file_uri)
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(java_uri)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return reader.readFooter(spark._jsc.hadoopConfiguration(), path).getBlocks()


def read_file_metadata(files_df: DataFrame) -> DataFrame:
    """Return each `file` with its `bytes`, `footer_bytes` and `columns` (type, offset and size).

    Footers are read on the executors, so this scales to any number of files. All metadata fields
    are null for a file that is not valid Parquet.
    """
    schema = StructType.fromDDL(_FILE_METADATA_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_footer(uri: str) -> dict:
        fs, path = FileSystem.from_uri(quote(uri, ":/@%").replace("s3a://", "s3://", 1))
        try:
            with fs.open_input_file(path) as file:
                file_size = file.size()
                footer = pq.read_metadata(file)
        except pa.ArrowInvalid:
            return {"file": uri}
        columns = {
            field.name: {
                "name": field.name,
                "type": from_arrow_type(field.type).simpleString(),
            }
            for field in footer.schema.to_arrow_schema()
        }
        for row_group in map(footer.row_group, range(footer.num_row_groups)):
            for chunk in map(row_group.column, range(row_group.num_columns)):
                leaf_path = chunk.path_in_schema
                column = columns.get(leaf_path) or columns[leaf_path.partition(".")[0]]
                column.setdefault(
                    "start", chunk.dictionary_page_offset or chunk.data_page_offset
                )
                column["bytes"] = column.get("bytes", 0) + chunk.total_compressed_size
        values = uri, file_size, footer.serialized_size, list(columns.values())
        return dict(zip(schema.names, values, strict=True))

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [read_footer(uri) for uri in batch["file"].to_pylist()]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return files_df.select("file").mapInArrow(read_footers, schema)
