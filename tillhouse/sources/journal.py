"""Marker files that track whether a table's last write completed and which columns were added."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from tillhouse.sources import files

_ALREADY_FINISHED = "already over"


@dataclass(frozen=True)
class WriteRecord:
    """A logged write and the resulting table progress. Updates can be replayed from staged data."""

    id: str
    progress: dict[str, int]
    staged_path: str | None = None
    replaced_days: list[int | None] | None = None
    appended_columns: list[str] | None = None


class WriteAheadLog:
    """Logs each write before it starts and again after it completes.

    A truncated marker is treated as missing. This is safe for both markers: either the write has
    not modified the table yet, or it is simply replayed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.folder = folder

    def finished(self) -> WriteRecord | None:
        """Return the last completed write, if any."""
        started = self._read("started")
        return (
            started
            if started and started.id == _ALREADY_FINISHED
            else self._read("finished")
        )

    def unfinished(self) -> WriteRecord | None:
        """Return the write that started but did not complete, if any."""
        started = self._read("started")
        return None if started == self.finished() else started

    @contextmanager
    def recording(self, record: WriteRecord) -> Iterator[None]:
        if self._read("started") != record:
            self._write("started", record)
        yield
        self._write("finished", record)

    def record_completed(self, progress: dict[str, int]) -> None:
        """Log a write that has already completed. A crash here leaves nothing to replay."""
        record = WriteRecord(_ALREADY_FINISHED, progress)
        self._write("started", record)
        self._write("finished", record)

    def added_columns(self) -> dict[str, str]:
        """Return the added columns and their data types, read from one marker file per column.

        Truncated markers are skipped, since no data was ever written to those columns.
        """
        folder = f"{self.folder}/columns"
        marker_texts = {
            marker.partition("-")[2]: files.read_text(self._spark, f"{folder}/{marker}")
            for marker in sorted(files.list_names(self._spark, folder))
        }
        return {
            name: text.strip()
            for name, text in marker_texts.items()
            if text.endswith("\n")
        }

    def add_column(self, name: str, data_type: str) -> None:
        marker_path = f"{self.folder}/columns/{len(self.added_columns()):04}-{name}"
        files.write_text(self._spark, marker_path, f"{data_type}\n")

    def _read(self, marker: str) -> WriteRecord | None:
        text = files.read_text(self._spark, f"{self.folder}/{marker}.json")
        try:
            return WriteRecord(**json.loads(text)) if text else None
        except json.JSONDecodeError:
            return None

    def _write(self, marker: str, record: WriteRecord) -> None:
        files.write_text(
            self._spark, f"{self.folder}/{marker}.json", json.dumps(asdict(record))
        )
