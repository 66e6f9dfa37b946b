"""Track which input files have been ingested into a table.

New rows are detected by file, regardless of their timestamps. A *ledger* is the manifest of files
ingested into a table. It is written first and then referenced in the table's metadata (``notes``),
so it is committed atomically with the data.
"""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, substring_index, unix_millis

from shelfcast.functions.joins import union_all
from shelfcast.sources.inputs import Input
from shelfcast.sources.storage import Storage
from shelfcast.sources.tables import Table

LEDGER = "ledger"


class Snapshot:
    """A point-in-time listing of Parquet input files. Files that arrive later are ignored."""

    def __init__(self, storage: Storage, sources: Sequence[Input]) -> None:
        self._spark = storage.spark
        self._locations = {source.name: storage.location(source) for source in sources}
        self.rows = {source.name: storage.read(source) for source in sources}
        self._files = union_all([self._list(name) for name in self.rows])

    def record(self, table: Table) -> dict[str, str]:
        """Write a ledger of only this snapshot's files and return the metadata referencing it."""
        return self._store(self._files, table)

    def record_merged(self, table: Table) -> dict[str, str]:
        """Like ``record``, but also include the files in the table's existing ledger."""
        return self._store(self._files.union(self._ledger(table)).distinct(), table)

    def new_rows(self, table: Table) -> dict[str, DataFrame]:
        """Return the rows from any files not yet in the table's ledger, keyed by input name.

        Merged files may be deleted, but a modified file raises ``ValueError`` because its new rows
        cannot be distinguished from those already merged.
        """
        ledger = self._ledger(table).withColumnRenamed("stamp", "merged")
        files = self._files.join(ledger.drop("path"), ["input", "name"], "left")
        paths_by_input: dict[str, list[str]] = {}
        for file in files.filter("NOT stamp <=> merged").collect():
            if file.merged:
                raise ValueError(
                    f"{file.path} changed after it was merged; rebuild the table"
                )
            paths_by_input.setdefault(file.input, []).append(file.path)
        return {name: self._read(name, paths) for name, paths in paths_by_input.items()}

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        """Read a subset of an input's files, preserving its partition columns."""
        location = self._locations[name]
        df = self.rows[name]
        if location.is_file():
            return df
        return self._spark.read.load(
            paths, "parquet", df.schema, basePath=location.path
        )

    def _list(self, name: str) -> DataFrame:
        """List an input's files by relative name, so moving the data folder won't reingest them."""
        paths = [unquote(path) for path in self.rows[name].inputFiles()]
        return self._spark.read.load(paths, "binaryFile").select(
            lit(name).alias("input"),
            substring_index("path", f"/{name}.parquet", -1).alias("name"),
            struct("length", unix_millis("modificationTime").alias("modified")).alias(
                "stamp"
            ),
            "path",
        )

    def _ledger(self, table: Table) -> DataFrame:
        path = (table.folder / table.notes[LEDGER]).path
        return self._spark.read.schema(self._files.schema).parquet(path)

    def _store(self, files: DataFrame, table: Table) -> dict[str, str]:
        relative_path = f"ledgers/{uuid.uuid4().hex}"
        files.write.parquet((table.folder / relative_path).path)
        return {LEDGER: relative_path}
