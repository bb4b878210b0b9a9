"""Sources of feed pages and report files: a live API, or a directory of input tables to replay."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foliolake.operators.documents import FileSource
from foliolake.operators.paging import DOCUMENT_FEED, PaginationConfig
from foliolake.runtime import create_local_df
from foliolake.sources.downloads import make_replay_source, make_http_source
from foliolake.sources.feed import FeedClient, read_paged_api, add_query_params
from foliolake.sources.inputs import read_input

# Safe upper bound for page offsets, which are 32-bit integers.
UNLIMITED_HITS = 2**30


@dataclass(frozen=True)
class ReportSource:
    """A live API or replay directory at ``location``.

    A live API is queried through ``client`` for all reports, optionally filtered by ``document_type``. ``hits``
    limits the number of search results, rounded up to whole pages. On replay, all recorded results are included
    and assumed to match ``document_type``.
    """

    location: str
    hits: int | None = None
    document_type: str | None = None
    client: FeedClient = FeedClient()

    @property
    def is_live(self) -> bool:
        """Whether the location is an HTTP(S) URL."""
        return self.location.startswith(("http://", "https://"))

    def project_pages(self, spark: SparkSession) -> DataFrame:
        """Return the request attempts for the project feed."""
        return self._attempts(spark, self.location, PaginationConfig())

    @property
    def search_rules(self) -> PaginationConfig:
        """The pagination config for the report search."""
        limit = self.hits or UNLIMITED_HITS
        return PaginationConfig(
            DOCUMENT_FEED,
            min(limit, PaginationConfig.page_size),
            max_offset=limit - 1,
            needs_total=False,
        )

    def document_pages(self, spark: SparkSession) -> DataFrame:
        """Return the request attempts for the report search."""
        url = (
            add_query_params(self.location, {"docty": self.document_type})
            if self.document_type
            else self.location
        )
        return self._attempts(spark, url, self.search_rules)

    def report_files(self, spark: SparkSession) -> FileSource:
        """Return a source for the files linked from the report search results."""
        if self.is_live:
            return make_http_source(self.client.fetch)
        return make_replay_source(read_input(spark, self.location, "report_files"))

    def _attempts(
        self, spark: SparkSession, url: str, config: PaginationConfig
    ) -> DataFrame:
        if not self.is_live:
            return read_input(spark, self.location, "api_pages")
        pulls_df = create_local_df(spark, [(1, url)], "pull_id bigint, url string")
        return read_paged_api(pulls_df, config, self.client)
