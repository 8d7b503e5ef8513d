"""SQL table functions for the three table-valued reports.

After :func:`register_report_functions`, SQL callers can write::

    SELECT * FROM net_transfers();
    SELECT * FROM completed_tasks();
    SELECT * FROM stayed_on_campus(day => DATE'2026-06-16');

The functions read the session's temporary views of the school tables, so
the views are registered first.  Each returns the same rows as the
DataFrame report of the same name.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from peerlens.sources.tables import School

NET_TRANSFERS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION net_transfers()
RETURNS TABLE (peer1 STRING, peer2 STRING, points_amount BIGINT)
RETURN
  SELECT x.checking_peer, x.checked_peer, x.points_amount - y.points_amount
  FROM ledger AS x
  JOIN ledger AS y ON x.checking_peer = y.checked_peer AND x.checked_peer = y.checking_peer
"""

COMPLETED_TASKS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION completed_tasks()
RETURNS TABLE (peer STRING, task STRING, xp BIGINT)
RETURN
  SELECT p.nickname, t.title, x.xp_amount
  FROM xp AS x
  JOIN checks AS c ON c.id = x.check_id
  JOIN peers AS p ON p.nickname = c.peer
  JOIN tasks AS t ON t.title = c.task
"""

STAYED_ON_CAMPUS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION stayed_on_campus(day DATE)
RETURNS TABLE (peer STRING)
RETURN
  SELECT g.peer
  FROM gate_events AS g
  WHERE g.date = stayed_on_campus.day
  GROUP BY g.peer
  HAVING count(g.state) = 2
"""


LATEST_REVIEW_START_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION latest_review_start(checked_peer STRING, checking_peer STRING, task_name STRING)
RETURNS TABLE (found_check_id BIGINT, found_check_time INT)
RETURN
  SELECT s.start.check_id, s.start.time_s
  FROM latest_review_starts AS s
  WHERE s.checked_peer = latest_review_start.checked_peer
    AND s.checking_peer = latest_review_start.checking_peer
    AND s.task = latest_review_start.task_name
"""

LATEST_AUTOTEST_START_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION latest_autotest_start(checked_peer STRING, task_name STRING)
RETURNS TABLE (found_check_id BIGINT, found_check_time INT)
RETURN
  SELECT s.start.check_id, s.start.time_s
  FROM latest_autotest_starts AS s
  WHERE s.checked_peer = latest_autotest_start.checked_peer AND s.task = latest_autotest_start.task_name
"""

LOOKUP_VIEWS_SQL = (
    """
CREATE OR REPLACE TEMPORARY VIEW latest_review_starts AS
  SELECT c.peer AS checked_peer, r.checking_peer, c.task, max_by(struct(r.check_id, r.time_s), r.id) AS start
  FROM reviews AS r JOIN (SELECT DISTINCT id, peer, task FROM checks) AS c ON c.id = r.check_id
  WHERE r.state = 'Start'
  GROUP BY ALL
""",
    """
CREATE OR REPLACE TEMPORARY VIEW latest_autotest_starts AS
  SELECT c.peer AS checked_peer, c.task, max_by(struct(a.check_id, a.time_s), a.id) AS start
  FROM autotests AS a JOIN (SELECT DISTINCT id, peer, task FROM checks) AS c ON c.id = a.check_id
  WHERE a.state = 'Start'
  GROUP BY ALL
""",
)

LOOKUP_QUERY = """
SELECT 'review' AS lookup, c.seq, f.found_check_id, f.found_check_time
FROM review_commands AS c, LATERAL latest_review_start(c.checked_peer, c.checking_peer, c.task) AS f
UNION ALL
SELECT 'autotest', c.seq, f.found_check_id, f.found_check_time
FROM autotest_commands AS c, LATERAL latest_autotest_start(c.checked_peer, task_name => c.task) AS f
"""


def register_views(school: School) -> None:
    """Register the ten tables as temporary views under their own names."""
    for name, df in school.items():
        df.createOrReplaceTempView(name)


def register_report_functions(spark: SparkSession, school: School | None = None) -> None:
    """Create the SQL table functions (and, given ``school``, the views they read)."""
    if school is not None:
        register_views(school)
    for statement in (
        NET_TRANSFERS_SQL,
        COMPLETED_TASKS_SQL,
        STAYED_ON_CAMPUS_SQL,
        *LOOKUP_VIEWS_SQL,
        LATEST_REVIEW_START_SQL,
        LATEST_AUTOTEST_START_SQL,
    ):
        spark.sql(statement)
