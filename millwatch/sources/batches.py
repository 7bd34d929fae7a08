"""A bronze layer of stream batches that stays small and always reads whole.

The stream writes each micro-batch to a folder of its own.  Maintenance merges
the dates of finished batches into one folder per date and then publishes a new
list of what the layer consists of: the merged folders, and up to which number
the batches of a stream are in them.  Readers take the newest complete list and
the batches after it, so a switch happens at once for every date.

Replaced folders are removed by ``remove_replaced``, called once no reader needs
them.  It removes only folders that this process has written itself; those of
earlier processes are left to the operator of the storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwatch.model import BRONZE_SCHEMA
from millwatch.plans.pipeline import bronze_rows
from millwatch.sources import layers

#: A row names the folder of a merged date, or up to which number a stream's batches are merged.
LIST_SCHEMA = "date date, folder string, stream string, through long"


class BatchedBronze:
    """The layer under ``root``: ``batches/``, ``merged/`` and ``lists/``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.written: set[str] = set()  # folders made by this process

    # --- writing ---

    def append(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        """Writes a stream of source readings to the layer, each micro-batch once.

        The batches carry the id that Spark keeps in ``checkpoint``, so a stream
        that begins anew never meets the batches of an older one.
        """

        def step(batch: DataFrame, number: int) -> None:
            stream_id = self.spark.read.json(f"{checkpoint}/metadata").first()["id"]
            folder = f"{self.root}/batches/{stream_id}/{number}"
            if not layers.layer_exists(self.spark, f"{folder}/_SUCCESS"):
                self.written.add(folder)
                layers.write_dates(bronze_rows(batch), folder)

        writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
        return writer.foreachBatch(step).start()

    # --- reading ---

    def _list(self) -> tuple[dict, dict[str, int]]:
        """Merged folders by date, and the last merged batch by stream."""
        version = layers.current_snapshot(self.spark, f"{self.root}/lists")
        rows = self.spark.read.schema(LIST_SCHEMA).parquet(version).collect() if version else []
        return {r.date: r.folder for r in rows if r.folder}, {r.stream: r.through for r in rows if r.stream}

    def _new_batches(self, through: dict[str, int]) -> dict[str, list[int]]:
        """The complete batches after those merged, by stream."""
        found = {}
        for stream in layers.folder_names(self.spark, f"{self.root}/batches"):
            numbers = sorted(int(n) for n in layers.folder_names(self.spark, f"{self.root}/batches/{stream}"))
            done = lambda n: layers.layer_exists(self.spark, f"{self.root}/batches/{stream}/{n}/_SUCCESS")
            found[stream] = [n for n in numbers if n > through.get(stream, -1) and done(n)]
        return found

    def _rows(self, folders: list[str]) -> DataFrame:
        """The rows of some folders; a merged date has its date in its name, a batch has folders by date."""
        parts = [self.spark.read.schema(BRONZE_SCHEMA).option("basePath", base).parquet(*inside) for base, inside in _by_base(folders).items()]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], BRONZE_SCHEMA)

    def read(self) -> DataFrame:
        """All readings, as they are at this moment."""
        merged, through = self._list()
        batches = [f"{self.root}/batches/{stream}/{n}" for stream, numbers in self._new_batches(through).items() for n in numbers]
        return self._rows([*merged.values(), *batches])

    # --- maintenance ---

    def maintain(self, keep_days: int) -> set[str]:
        """Merges finished batches by date and drops dates more than ``keep_days`` before the newest one.

        Returns the folders that the layer no longer needs.  Only dates with new
        batches are written; without any, and without expired dates, nothing changes.
        """
        merged, through = self._list()
        fresh = {stream: numbers for stream, numbers in self._new_batches(through).items() if numbers}
        batches = [f"{self.root}/batches/{stream}/{n}" for stream, numbers in fresh.items() for n in numbers]
        new = self._rows(batches)
        touched = sorted(r.date for r in new.select("date").distinct().collect())
        if not touched and not merged:
            return set()
        newest = max([*touched, *merged])
        stays = lambda day: (newest - day).days <= keep_days
        wanted = [day for day in touched if stays(day)]
        if not batches and all(map(stays, merged)):
            return set()
        current = {day: folder for day, folder in merged.items() if stays(day)}
        if wanted:
            target = f"{self.root}/merged/{layers.version_name()}"
            old = self._rows([current[day] for day in wanted if day in current])
            layers.write_dates(new.where(F.col("date").isin(wanted)).unionByName(old), target)
            current |= {day: f"{target}/date={day}" for day in wanted}
            self.written |= {current[day] for day in wanted}
        through |= {stream: numbers[-1] for stream, numbers in fresh.items()}
        rows = [(day, folder, None, None) for day, folder in current.items()] + [(None, None, *pair) for pair in through.items()]
        layers.write_snapshot(self.spark, self.spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1), f"{self.root}/lists")
        return {*batches, *merged.values()} - set(current.values())

    def remove_replaced(self, folders: set[str]) -> set[str]:
        """Removes those of ``folders`` that this process has written; returns the others."""
        for folder in folders & self.written:
            layers.remove_own_folder(self.spark, folder)
        left = folders - self.written
        self.written -= folders
        return left


def _by_base(folders: list[str]) -> dict[str, list[str]]:
    """Folders by the one above their ``date=`` level."""
    found: dict[str, list[str]] = {}
    for folder in folders:
        head, _, name = folder.rpartition("/")
        found.setdefault(head if name.startswith("date=") else folder, []).append(folder)
    return found
