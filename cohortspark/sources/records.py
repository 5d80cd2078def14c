"""Access to a folder of student-record extracts, one Parquet file or folder per table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from cohortspark.sources import folders
from cohortspark.sources.schemas import SCHEMAS
from cohortspark.sources.stored import StoredTable

# Code lists up to this size on disk are broadcast; larger ones use a shuffle join.
BROADCAST_LIMIT_BYTES = 4 * 1024**2

# Maximum micro-batch size, so a stream that starts with a backlog processes it incrementally.
STREAM_BATCH_BYTES = 256 * 1024**3


def _blank_as_null(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"IF({expr} != '', {expr}, NULL)"
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, item -> {_blank_as_null('item', data_type.elementType)})"
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"'{f.name}', " + _blank_as_null(f"{expr}.{f.name}", f.dataType)
            for f in data_type
        )
        return f"IF({expr} IS NULL, NULL, named_struct({fields}))"
    return expr


def blanks_as_null(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema`, recursively converting empty strings (the sources' null marker) to null."""
    return df.selectExpr(
        *[f"{_blank_as_null(f.name, f.dataType)} AS {f.name}" for f in schema]
    )


class StudentRecords:
    """Reader for the extracts in `folder` (`<name>.parquet` or load job output), using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        loaded_paths = StoredTable(self.spark, self.folder, name).live_paths()
        return (
            loaded_paths[0]
            if loaded_paths
            else folders.join_path(self.folder, f"{name}.parquet")
        )

    def fingerprint(self, name: str) -> str:
        return folders.fingerprint(self.spark, self.path(name))

    def size_in_bytes(self, *names: str) -> int:
        """Return the total size on disk of the named extracts (all by default), skipping missing ones."""
        paths = (
            path
            for path in map(self.path, names or SCHEMAS)
            if folders.exists(self.spark, path)
        )
        return sum(folders.size_in_bytes(self.spark, path) for path in paths)

    def raw(self, name: str) -> DataFrame:
        """Read an extract without cleaning it. Its files are listed once, so all callers see the same set."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self._opened[name]

    def table(self, name: str, where: Column | None = None) -> DataFrame:
        """Read an extract, converting empty strings to null.

        `where` is applied to the raw values, so unlike a later string filter it is pushed down to the Parquet scan.
        """
        df = self.raw(name)
        return blanks_as_null(df if where is None else df.filter(where), SCHEMAS[name])

    def stream(self, name: str, where: Column | None = None) -> DataFrame:
        """Like `table`, but read the extract's files as a stream as they arrive. Fails if the extract does not exist.

        Tables written by the load job are rejected: each load is a full refresh, so rows would be double-counted.
        """
        if StoredTable(self.spark, self.folder, name).exists():
            raise ValueError(
                f"{self.folder} holds loaded tables; stream from the folder where the extracts arrive"
            )
        if not folders.exists(self.spark, self.path(name)):
            raise FileNotFoundError(
                f"There is no extract to follow at {self.path(name)}"
            )
        # The file source treats a plain path as a folder, whereas a glob can match a folder or a single file.
        glob_pattern = folders.join_path(self.folder, f"{{{name}}}.parquet")
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", STREAM_BATCH_BYTES
        )
        df = reader.parquet(glob_pattern)
        return blanks_as_null(df if where is None else df.filter(where), SCHEMAS[name])

    def code_list(self, list_name: str, code_alias: str, *columns: str) -> DataFrame:
        """Return one code list with `code` renamed to `code_alias`, with a broadcast hint if small enough."""
        codes = self.table("code_lists", col("list_name") == list_name)
        codes = codes.selectExpr(f"code AS {code_alias}", *columns)
        return self.broadcast_codes(codes)

    def broadcast_codes(self, codes: DataFrame) -> DataFrame:
        """Add a broadcast hint to a subset of `code_lists`, unless that extract exceeds the broadcast limit."""
        return (
            broadcast(codes)
            if self._code_list_bytes <= BROADCAST_LIMIT_BYTES
            else codes
        )

    @cached_property
    def _code_list_bytes(self) -> int:
        return folders.size_in_bytes(self.spark, self.path("code_lists"))
