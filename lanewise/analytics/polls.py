"""Pagination completeness checks for polls of the incident feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count_if,
    explode,
    unix_seconds,
    when,
)

from lanewise.analytics.closures import POLL_SECONDS
from lanewise.functions.json_decoding import allow_duplicate_keys
from lanewise.functions.times import round_down
from lanewise.ingest.responses import with_events
from lanewise.operators.frames import max_per_key, repartition_small_scan
from lanewise.sources.workspace import materialize

PAGE_SIZE = 20
_POLL_KEYS = ["district", "poll_time"]


def incident_poll_audit(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Report where and why pagination stopped for every combination of district and observed poll time.

    Pagination starts at offset 0 and continues while pages are valid and full. A poll is ``complete`` if it stops at a
    valid page. After a ``missing_page`` or ``bad_page``, an absent incident has not necessarily been cleared.
    ``n_events`` counts the events on reachable pages, and ``n_unreached`` counts the unreachable offsets. Pages are
    deduplicated by keeping the latest.
    """
    poll_time = round_down(unix_seconds("polled_at"), POLL_SECONDS).alias("poll_time")
    with allow_duplicate_keys(pages.sparkSession):
        event_counts = with_events(repartition_small_scan(pages)).withColumn(
            "n_events", array_size("events")
        )
        event_counts = event_counts.select(
            "district", poll_time, "page_offset", "polled_at", "page_id", "n_events"
        )
        latest_pages = max_per_key(
            event_counts,
            [*_POLL_KEYS, "page_offset"],
            ["polled_at", "page_id", "n_events"],
        )
        latest_pages = materialize(latest_pages, "poll-pages")

    offset = col("page_offset")
    n_events = col("n_events")
    last_offset = col("last_offset")
    poll_window = Window.partitionBy(_POLL_KEYS)
    is_full = (offset >= 0) & (offset % page_size == 0) & (n_events == page_size)
    # Pagination continues past a full page if and only if every preceding offset also has a full page.
    can_advance = is_full & (
        offset == (count_if(is_full).over(poll_window.orderBy(offset)) - 1) * page_size
    )
    flagged_pages = latest_pages.withColumn("passed", can_advance).withColumn(
        "last_offset", count_if("passed").over(poll_window) * page_size
    )
    is_reachable = col("passed").eqNullSafe(True) | (offset == last_offset)
    status = when(n_events.isNull(), "bad_page").otherwise("complete")
    poll_stats = flagged_pages.groupBy(*_POLL_KEYS, "last_offset").agg(
        F.max(when(offset == last_offset, status)).alias("status"),
        F.sum(when(is_reachable, n_events)).alias("n_events"),
        count_if(~is_reachable).alias("n_unreached"),
    )
    defaults = {
        "status": "missing_page",
        "last_offset": 0,
        "n_events": 0,
        "n_unreached": 0,
    }
    return (
        _expected_polls(latest_pages)
        .join(poll_stats, _POLL_KEYS, "left")
        .fillna(defaults)
        .select(*_POLL_KEYS, *defaults)
    )


def _expected_polls(pages: DataFrame) -> DataFrame:
    """Return the Cartesian product of districts and poll times.

    The collected set stays small: there are at most 144 poll times per day, regardless of the number of districts.
    """
    poll_times = pages.agg(collect_set("poll_time")).scalar()
    districts = pages.select("district").distinct().withColumn("poll_times", poll_times)
    return districts.select("district", explode("poll_times").alias("poll_time"))
