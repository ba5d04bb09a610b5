"""A durable log of completed work, which lets a restarted job skip what is already done."""

import json
from bisect import bisect_left
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from wattloom.sources.files import Folder


class Journal:
    """An append-only log of named entries, each a small JSON file that is never modified or deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._pages = Folder(spark, path)

    def __contains__(self, name: str) -> bool:
        return quote(name, safe="") in self._page()

    def record(self, name: str, **metadata: Any) -> None:
        """Add an entry. Raises FileExistsError if the name already exists."""
        self._page().create_text(quote(name, safe=""), json.dumps(metadata))

    def facts(self, name: str) -> dict[str, Any]:
        """Return an entry's metadata, or an empty dict if the entry does not exist."""
        page_dir = self._page()
        filename = quote(name, safe="")
        return json.loads(page_dir.read_text(filename)) if filename in page_dir else {}

    def read(self, prefix: str, schema: str) -> DataFrame:
        """Read entries whose names start with ``prefix`` as a DataFrame, for when they won't fit in driver memory."""
        page_dir = self._page()
        return self._spark.read.schema(schema).json(
            [f"{page_dir.path}/{prefix}*"] if page_dir.has_match(f"{prefix}*") else []
        )

    def count(self, prefix: str) -> int:
        """Count the entries named ``<prefix>1``, ``<prefix>2``, etc., using binary search to avoid listing them."""
        page_dir, upper_bound = self._page(), 1
        while f"{prefix}{upper_bound}" in page_dir:
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda seq: f"{prefix}{seq}" not in page_dir,
        )

    def start_over(self) -> None:
        """Atomically reset the journal by switching to a new, empty page (a numbered subdirectory)."""
        if self._pages.exists():
            self._page(ahead=1).make()

    def _page(self, ahead: int = 0) -> Folder:
        latest_page = max(
            (int(name) for name in self._pages.names() if name.isdigit()), default=0
        )
        return Folder(self._spark, f"{self._pages.path}/{latest_page + ahead}")
