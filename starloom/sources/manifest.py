"""A small manifest with atomic commits, even on file systems that do not support renames."""

import json
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from starloom.sources import filesystem


@dataclass(frozen=True)
class Manifest:
    """A versioned JSON value that alternates between two files to survive partial writes."""

    spark: SparkSession
    location: str

    def read(self) -> Any:
        """Return the latest committed value, or None if nothing has been committed."""
        return self._newest()["value"]

    def commit(self, value: Any) -> None:
        """Commit ``value`` as the next version."""
        version = self._newest()["version"] + 1
        text = json.dumps({"version": version, "value": value})
        filesystem.write_text(self.spark, f"{self.location}.{version % 2}", f"{text}\n")

    def _text(self, slot: int) -> str:
        try:
            return filesystem.read_text(self.spark, f"{self.location}.{slot}")
        except Py4JJavaError as error:
            # On a local file system, an interrupted write can cause a checksum mismatch.
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
            return ""

    def _newest(self) -> dict:
        complete_entries = (
            json.loads(text) for text in map(self._text, (0, 1)) if text.endswith("\n")
        )
        return max(
            complete_entries,
            key=lambda entry: entry["version"],
            default={"version": 0, "value": None},
        )
