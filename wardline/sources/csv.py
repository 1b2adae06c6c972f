"""CSV files with a header that give back every text as it was written.

Quoting follows RFC 4180: fields with commas, quotes or line breaks are quoted, quotes are doubled.
White space at the ends of a text stays. A missing value is an empty field, an empty text a quoted
one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_FORMAT = {"escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_EMPTY = "\x01"  # how the reader tells an empty text from a missing value
EXTRA_COLUMNS = 20


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header into the new folder ``path``."""
    times = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    df.write.options(**_FORMAT, header="true", timestampFormat=times).csv(path)


def _bind(names: list[str], width: int):
    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Columns by the header of their own file, which is the first row of every file."""
        file, place = None, {}
        for batch in batches:
            files = batch["file"].to_pylist()
            starts = [k for k in range(len(files)) if files[k] != (files[k - 1] if k else file)]
            cuts = sorted({0, *starts, len(files)})
            for first, last in pairwise(cuts):
                if first in starts:
                    file = files[first]
                    header = [(batch.column(k)[first].as_py() or "").strip().removeprefix("\ufeff") for k in range(width)]
                    if header[-1]:
                        raise ValueError(f"{file} has more than {width - 1} columns")
                    place = {name: k for k, name in reversed(list(enumerate(header)))}
                    first += 1
                rows = batch.slice(first, last - first)
                columns = [rows.column(place[n]) if n in place else pa.nulls(len(rows), pa.string()) for n in names]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return bind


def read_csv(spark: SparkSession, path: str, schema: StructType, null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Typed read of one CSV file or a folder of them, each with its own header.

    Columns bind by the header names of the file they are in, so files may order them differently.
    One that a file lacks is missing in its rows; others are left out (a file may have up to
    ``EXTRA_COLUMNS`` of these). Of equal names the first counts. A value that does not parse is
    missing, as are ``null_tokens`` (such as ``NA``). Texts may hold line breaks, so a file is read by one task: split large
    exports into several files, as ``write_csv`` does.
    """
    width = len(schema) + EXTRA_COLUMNS + 1
    raw = (
        spark.read.options(**_FORMAT, header="false", multiLine="true", recursiveFileLookup="true", emptyValue=_EMPTY, maxCharsPerColumn="-1")
        .schema(", ".join(f"c{k} string" for k in range(width)))
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("file"))
    )
    names = schema.names
    texts = raw.mapInArrow(_bind(names, width), ", ".join(f"`{n}` string" for n in names))
    columns = []
    for field in schema.fields:
        value = F.col(f"`{field.name}`")
        if null_tokens:
            value = F.when(~value.isin(list(null_tokens)), value)
        if isinstance(field.dataType, StringType):
            value = F.when(value == _EMPTY, "").otherwise(value)
        else:
            value = value.try_cast(field.dataType)
        columns.append(value.alias(field.name))
    return texts.select(*columns)
