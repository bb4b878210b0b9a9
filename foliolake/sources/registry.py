"""Model registry for outcome model versions and their aliases, such as ``champion``."""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from foliolake.sources.journal import CommitLog, make_folder
from foliolake.sources.lakehouse import Lakehouse

CHAMPION = "champion"


class MissingModelError(LookupError):
    """Raised when no model exists for the given path, version or alias."""
