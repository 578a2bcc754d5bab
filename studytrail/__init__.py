"""Learner-engagement analytics on Apache Spark.

A learning service sends students activities (videos, quizzes and projects) by chat. This package
transforms its roster and three event logs into engagement marts, and provides the accompanying
data quality checks, reports, streaming jobs and models.
"""

from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.sources.tables import Logs, read_logs, read_roster
from studytrail.storage.warehouse import Warehouse

__all__ = ["DEFAULT_RULES", "Logs", "Rules", "Warehouse", "read_logs", "read_roster"]
