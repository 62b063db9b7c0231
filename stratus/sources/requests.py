"""Write requests as files that keep their sending order.

``RequestFolder`` is a Spark data source for writing: each row's ``body`` becomes the file ``name`` in
one folder. A task writes its rows in the order in which it gets them. When all tasks are done, the
folder gets an empty ``_SUCCESS`` file; readers take a folder without one as unfinished. If the job
fails, the files that it wrote are removed again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

c = F.col

#: Request bodies that a Python worker holds at once; one may have several megabytes.
BODIES_AT_ONCE = 1
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class RequestWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def _open(self) -> tuple[fs.FileSystem, str]:
        if "://" in self.folder or self.folder.startswith("file:"):
            return fs.FileSystem.from_uri(self.folder)
        return fs.LocalFileSystem(), self.folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = self._open()
        files.create_dir(folder)
        names: list[str] = []
        try:
            for batch in iterator:
                for name, body in zip(batch.column("name").to_pylist(), batch.column("body"), strict=True):
                    names.append(name)
                    with files.open_output_stream(f"{folder}/{name}") as out:
                        out.write(body.as_buffer())
        except BaseException:
            self._remove(names)
            raise
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        files, folder = self._open()
        files.create_dir(folder)
        files.open_output_stream(f"{folder}/_SUCCESS").close()

    def abort(self, messages: list[Written | None]) -> None:
        for message in messages:
            self._remove(message.names if message else [])

    def _remove(self, names: list[str]) -> None:
        files, folder = self._open()
        for name in names:
            if files.get_file_info(f"{folder}/{name}").is_file:
                files.delete_file(f"{folder}/{name}")


class RequestFolder(DataSource):
    """Write-only source with the columns ``name`` and ``body`` and the option ``path``."""

    @classmethod
    def name(cls) -> str:
        return "request_folder"

    def writer(self, schema: StructType, overwrite: bool) -> RequestWriter:
        return RequestWriter(self.options["path"])


def write_requests(requests: DataFrame, folder: str, shard: Column, order: Column) -> None:
    """Write every row's ``body`` as a file of its own into ``folder``, the requests of a shard by one
    task in the order of ``order``. Sorted by name, the files of a shard are in sending order."""
    requests.sparkSession.dataSource.register(RequestFolder)
    place = F.format_string("%06d-%09d", shard.cast("long"), order.cast("long"))
    named = requests.select(shard.alias("shard"), order.alias("order"), "request_id", "body",
                            F.concat(place, F.lit("-"), c("request_id"), F.lit(".json")).alias("name"))
    ordered = named.repartition("shard").sortWithinPartitions("shard", "order", "request_id").select("name", "body")
    conf = requests.sparkSession.conf
    usual = conf.get(BATCH_CONF)
    conf.set(BATCH_CONF, BODIES_AT_ONCE)
    try:
        ordered.write.format("request_folder").mode("append").option("path", folder).save()
    finally:
        conf.set(BATCH_CONF, usual)
