"""Registry of a warehouse's live tables."""

from __future__ import annotations

from studytrail.sources.tables import Logs
from studytrail.storage.warehouse import Warehouse
from studytrail.streaming import aggregates, engagement, video
from studytrail.streaming.live_table import LiveTable

LIVE_TABLES = {
    "assessment_events": aggregates.LiveAssessmentEvents,
    "message_signals": aggregates.LiveMessageSignals,
    "hourly_traffic": aggregates.LiveHourlyTraffic,
    "video_events": video.LiveVideoAttribution,
    "viewing_progress": video.LiveViewingProgress,
    "activity_funnel": engagement.LiveFunnel,
    "nudges": engagement.LiveNudges,
}


def open_live_table(warehouse: Warehouse, name: str) -> LiveTable[Logs]:
    """Open the live table ``name`` with its existing state, to read it or resume streaming.

    The table is published to SQL as ``live.NAME`` and refreshed after each batch.
    """
    live_table = LIVE_TABLES[name](warehouse.spark, warehouse.path("live", name))
    for result_name, result in live_table.results(name).items():
        warehouse.keep_published("live", result_name, result)
    return live_table
