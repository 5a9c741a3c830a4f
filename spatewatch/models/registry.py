"""Model registry of numbered forest versions, one of which is active."""

from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession
from spatewatch.storage.commits import CommitLog
