"""State from earlier micro-batches, partitioned so that each batch reads only the partitions it needs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tillcast.operators.skew import shuffle_partition_count
from tillcast.sources.inputs import empty_dataframe
from tillcast.sources.locations import Location, unique_name
from tillcast.streaming.runner import batch_run_id


class BatchLog:
    """Append-only Parquet log laid out as ``block=<block>/<batch>``.

    ``block`` is the partition key: a non-null number or date derived from each row. Data is never rewritten, and a
    batch adds a directory only to the partitions it has rows for. A replayed batch contains the same rows, so it only
    adds the directories that are still missing.
    """

    def __init__(self, folder: Location, schema: StructType, block: Column):
        self.folder = folder
        self.schema = schema
        self._block = block.cast("string").alias("block")

    def blocks_of(self, df: DataFrame) -> list[str]:
        """Return the distinct non-null partition values for the rows in ``df``."""
        return [
            row.block for row in df.select(self._block).dropna().distinct().collect()
        ]

    def before(self, batch_id: int, blocks: list[str]) -> DataFrame:
        """Read the rows that batches before ``batch_id`` appended to the given partitions."""
        folders = (
            [self.folder / f"block={block}" for block in blocks] if batch_id else []
        )
        current_run_id = batch_run_id(batch_id)
        paths = [
            f"{folder.path}/{name}"
            for folder in folders
            for name in folder.names()
            if name < current_run_id
        ]
        spark = self.folder.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, self.schema)
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch's rows to the log, skipping partitions that already contain the batch."""
        staging_dir = self.folder / unique_name("_staging/attempt")
        columns = self.schema.names
        partitioned = df.select(self._block, *columns).repartitionByRange(
            shuffle_partition_count(df.sparkSession), "block", *columns
        )
        partitioned.write.partitionBy("block").parquet(staging_dir.path)
        for block in staging_dir.names():
            target = self.folder / f"{block}/{batch_run_id(batch_id)}"
            if block.startswith("block=") and not target.exists():
                (staging_dir / block).publish_as(target)
