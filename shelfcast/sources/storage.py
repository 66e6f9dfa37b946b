"""Access to a job's input data and warehouse tables."""

from dataclasses import replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from shelfcast.sources import csv_files, inputs
from shelfcast.sources.feeds import ALL_FEEDS, SALES, Feed
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import Input
from shelfcast.sources.scratch import scratch_folder
from shelfcast.sources.tables import Table


class Storage:
    """An input data folder and a *warehouse* folder of stored tables.

    If no warehouse is given, the job runs standalone and writes its tables to a scratch folder
    that is deleted when the Spark application exits. ``sales_files`` selects the sales matrix
    input: either a Parquet table name, or a CSV file name or glob pattern.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse: str | None = None,
        sales_files: str | None = None,
    ) -> None:
        self.spark = spark
        self.data = Folder(spark, data_dir)
        self._sales_files = sales_files
        self.stands_alone = warehouse is None
        self._warehouse = None if warehouse is None else Folder(spark, warehouse)
        self._making_scratch = Lock()

    @property
    def warehouse(self) -> Folder:
        """The warehouse folder. Standalone jobs create a scratch folder on first access."""
        with self._making_scratch:
            if self._warehouse is None:
                self._warehouse = scratch_folder(self.spark)
        return self._warehouse

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.warehouse / name)

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the warehouse."""
        return self._warehouse is not None and self.table(name).exists()

    def table_names(self) -> list[str]:
        """List the names of all tables in the warehouse."""
        return [name for name in self.warehouse.names() if self.has_table(name)]

    def store(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table, including its schema, and read it back."""
        table = self.table(name)
        table.replace(df, partition_by)
        return table.read()

    def location(self, source: Input) -> Folder:
        """Return the expected location of an input's Parquet file or folder."""
        return self.data / f"{source.name}.parquet"

    def read(self, source: Input) -> DataFrame:
        """Read an input from the data folder, falling back to its CSV-loaded warehouse table."""
        location = self.location(source)
        if location.exists():
            return self.spark.read.schema(source.schema).parquet(location.path)
        if source.loaded and self.has_table(source.loaded):
            return self.table(source.loaded).read()
        raise FileNotFoundError(f"The input {location.path} is missing")

    def requests(self, route: str) -> DataFrame:
        """Read a route's service requests, inferring the schema to keep payload fields as sent."""
        requests = self.spark.read.parquet(self.location(inputs.REQUESTS).path)
        return requests.filter(col("route") == route)

    @property
    def sales_files(self) -> str:
        """The sales matrix files. Defaults to the landed Parquet table, then to all sales CSVs."""
        parquet_name = f"{inputs.SALES_MATRIX.name}.parquet"
        return self._sales_files or (
            parquet_name if self.data.count(parquet_name) else SALES.files
        )

    def sales_matrix(self) -> DataFrame:
        """Read the wide sales matrix, which has a variable number of day columns."""
        if self.sales_files.endswith(".parquet"):
            return self.spark.read.parquet((self.data / self.sales_files).path)
        return csv_files.read_sales_matrix(self.data, self.sales_files)

    def stamp(self, source: Input) -> str:
        """Return a fingerprint that changes when an input file is added, modified or deleted."""
        pattern = (
            self.sales_files
            if source is inputs.SALES_MATRIX
            else f"{source.name}.parquet"
        )
        if not self.data.count(pattern):
            return (
                f"version {self.table(source.loaded).version}"
                if source.loaded
                else "missing"
            )
        listing = self.spark.read.load((self.data / pattern).path, "binaryFile")
        checksum = bit_xor(xxhash64("path", "length", "modificationTime"))
        return f"files {listing.agg(checksum).first()[0]}"

    def delivered_feeds(self) -> list[Feed]:
        """Return the feeds with readable lines, including CSV sales. Raise if there are none."""
        has_landed_lines = self.location(inputs.CSV_LINES).exists()
        feeds = [
            feed
            for feed in ALL_FEEDS
            if has_landed_lines or self.data.count(feed.files)
        ]
        if not self.sales_files.endswith(".parquet") and self.data.count(
            self.sales_files
        ):
            feeds.append(replace(SALES, files=self.sales_files))
        if not feeds:
            raise FileNotFoundError(f"There is no delivery in {self.data.path}")
        return feeds

    def delivered_lines(self, feed: Feed) -> DataFrame:
        """Read the raw, unparsed lines of a feed's files."""
        if feed.name != SALES.name and self.location(inputs.CSV_LINES).exists():
            return self.read(inputs.CSV_LINES).filter(col("feed") == feed.name)
        return csv_files.read_lines(self.data, feed)
