"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement lives beside the job it describes; this module gathers them
by job name.  The SQL runs over the tables registered as views under their
own names (post_lines, stored_counts, ...).  Tests run each job and its SQL
on the same tables and compare rows.
"""

from __future__ import annotations

from iocpulse.operators.counts import LATEST_STORED_COUNTS_SQL
from iocpulse.operators.feed import FOLLOW_IDS_SQL, TERM_LIST_SQL
from iocpulse.operators.posts import JSON_LINES_SQL
from iocpulse.operators.reports import LANDING_REPLAYS_SQL, SENT_ALERT_RESENDS_SQL
from iocpulse.operators.trends import LABEL_SAVED_SUMMARIES_SQL
from iocpulse.sources.tables import READ_LINES_SQL

ORACLE_SQL: dict[str, str] = {
    "read_lines": READ_LINES_SQL,
    "json_lines": JSON_LINES_SQL,
    "latest_stored_counts": LATEST_STORED_COUNTS_SQL,
    "landing_replays": LANDING_REPLAYS_SQL,
    "sent_alert_resends": SENT_ALERT_RESENDS_SQL,
    "follow_ids": FOLLOW_IDS_SQL,
    "term_list": TERM_LIST_SQL,
    "label_saved_summaries": LABEL_SAVED_SUMMARIES_SQL,
}
