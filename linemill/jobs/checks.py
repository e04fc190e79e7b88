"""Handling of malformed input lines in jobs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from linemill.sources.lines import get_accepted_rows, fail_on_rejects, get_rejected_rows
from linemill.storage import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OnMalformed:
    """Skip and count malformed lines, or `fail` at the first; optionally keep them in a folder."""

    fail: bool = False
    quarantine: str | None = None

    @contextmanager
    def screening(self, parsed: DataFrame) -> Iterator[DataFrame]:
        """Yield the accepted rows, then log the skipped count once the block has consumed them.

        The count is observed during the job's own scan. Writing a quarantine adds a second scan.
        """
        if self.quarantine:
            files.require_absent(parsed.sparkSession, self.quarantine)
            get_rejected_rows(parsed).write.parquet(self.quarantine)
        if self.fail:
            yield get_accepted_rows(fail_on_rejects(parsed))
            return
        observation = Observation()
        yield get_accepted_rows(
            parsed.observe(observation, count("reason").alias("skipped"))
        )
        try:
            skipped_count = observation.get["skipped"]
        except Py4JJavaError:
            # If no rows are accepted, Spark may prune the stage along with its observed metric.
            skipped_count = get_rejected_rows(parsed).count()
        if skipped_count:
            log.warning("skipped %d malformed lines", skipped_count)


SKIP_MALFORMED = OnMalformed()
