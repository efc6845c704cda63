"""A parallel scan of a paged JSON API, as a Spark Python data source.

``spark.read.format("paged_api")`` with options:

* ``url``: a template with ``{endpoint}``, ``{limit}`` and ``{skip}``, e.g.
  ``https://api.example.com/{endpoint}?limit={limit}&skip={skip}`` (any
  scheme ``urllib`` opens, ``file://`` included);
* ``endpoint``: the listing to read; ``page_size`` (default 100);
* ``fetch_id``: a number identifying this listing run (default 0);
* ``pages_per_partition`` (default 8) and ``retries`` (default 2).

Planning makes the one request every listing needs, reads ``total`` from it
and splits the remaining offsets into input partitions; executors fetch
their pages in parallel.  Each page becomes one raw row -- page id, fetch id,
endpoint, fetch time, offset, limit, HTTP status and body -- the shape of the
raw page table, so the same parsing and validation apply.  A page that still
fails after its retries is kept with its status, for the page audit.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import urllib.error
import urllib.request
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = ("page_id bigint, fetch_id bigint, endpoint string, fetched_at timestamp_ntz, "
               "skip bigint, lim bigint, http_status bigint, body string")


def fetch_page(url: str, timeout: float = 30.0) -> tuple[int, str]:
    """One GET: the HTTP status (200 for a readable file) and the body text."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return getattr(resp, "status", None) or 200, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except (urllib.error.URLError, OSError) as err:
        # No HTTP status (missing file, refused connection): report it like one.
        missing = isinstance(getattr(err, "reason", err), FileNotFoundError)
        return (404 if missing else 503), json.dumps({"message": str(err)})


def page_offsets(total: int, page_size: int) -> list[int]:
    """Offsets of a listing of ``total`` records; a listing always has its first page."""
    return list(range(0, max(int(total), 1), page_size))


@dataclass
class PagePartition(InputPartition):
    offsets: list[int]


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.endpoint = options["endpoint"]
        self.page_size = int(options.get("page_size", 100))
        self.fetch_id = int(options.get("fetch_id", 0))
        self.per_partition = int(options.get("pages_per_partition", 8))
        self.retries = int(options.get("retries", 2))

    def _url(self, skip: int) -> str:
        return self.url.format(endpoint=self.endpoint, limit=self.page_size, skip=skip)

    def _get(self, skip: int) -> tuple[int, str]:
        status, body = fetch_page(self._url(skip))
        for attempt in range(self.retries):
            if status == 200:
                break
            time.sleep(min(2 ** attempt, 30))
            status, body = fetch_page(self._url(skip))
        return status, body

    def partitions(self):
        status, body = self._get(0)
        if status != 200:
            raise RuntimeError(f"first page of {self.endpoint} failed with HTTP {status}")
        offsets = page_offsets(json.loads(body)["total"], self.page_size)
        return [PagePartition(offsets[i:i + self.per_partition])
                for i in range(0, len(offsets), self.per_partition)]

    def read(self, partition: PagePartition):
        for skip in partition.offsets:
            status, body = self._get(skip)
            now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            yield (skip // self.page_size, self.fetch_id, self.endpoint, now, skip,
                   self.page_size, status, body)


class PagedApiDataSource(DataSource):
    """Raw pages of one paged JSON listing, fetched in parallel."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)


def read_listing(spark, url: str, endpoint: str, fetch_id: int = 0, page_size: int = 100):
    """Register the source if needed and read one listing's raw pages."""
    spark.dataSource.register(PagedApiDataSource)
    return (spark.read.format("paged_api").option("url", url).option("endpoint", endpoint)
            .option("fetch_id", str(fetch_id)).option("page_size", str(page_size)).load())
