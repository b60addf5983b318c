"""Files that Spark wrote, read inside Python tasks."""

from __future__ import annotations

import re
import sys

from pyarrow import fs
from pyspark import cloudpickle


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


# Shipped by value, so executors need pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
