"""A table kept as numbered, immutable versions.

Each commit writes a complete new version into a staging folder and renames
it into place, so a reader that opens the newest version sees either the old
or the new table, never a mix.  A version may carry a tag (a batch id); a
commit with a tag already present is skipped, which makes retried merges and
retried streaming batches idempotent.  One writer per table is assumed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardflow.sources import fs

_VERSION = re.compile(r"^v(\d{10})(?:-(.+))?$")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark, self.fmt = spark, fmt
        self.path = path.rstrip("/")

    def _versions(self) -> list[tuple[int, str | None, str]]:
        out = []
        for name in fs.list_dirs(self.spark, self.path):
            m = _VERSION.match(name)
            if m:
                out.append((int(m.group(1)), m.group(2), name))
        return sorted(out)

    def latest_path(self) -> str | None:
        versions = self._versions()
        return f"{self.path}/{versions[-1][2]}" if versions else None

    def has_tag(self, tag: str) -> bool:
        return any(t == tag for _, t, _ in self._versions())

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The newest version; with a ``schema``, a table that has no version
        yet reads as empty."""
        latest = self.latest_path()
        if latest is None and schema is not None:
            return self.spark.createDataFrame([], schema)
        if latest is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.format(self.fmt).load(latest)

    def commit(self, df: DataFrame, tag: str | None = None, files: int | None = None,
               sort_by: list[str] | None = None) -> str | None:
        """Write ``df`` as the next version; returns its path, or None when a
        version with ``tag`` already exists.

        With ``sort_by``, each file holds a range of these columns, and Parquet
        files carry Bloom filters on them, so looking up one key reads few row
        groups.  Without ``files``, adaptive execution joins small ranges into
        files of its advisory partition size.
        """
        if tag is not None and self.has_tag(tag):
            return None
        versions = self._versions()
        number = versions[-1][0] + 1 if versions else 1
        name = f"v{number:010d}" + (f"-{tag}" if tag is not None else "")
        staging = f"{self.path}/_staging/{uuid.uuid4().hex}"
        out, options = df, {}
        if sort_by:
            out = out.repartitionByRange(*([files] if files else []), *sort_by).sortWithinPartitions(*sort_by)
            options = {f"parquet.bloom.filter.enabled#{column}": "true" for column in sort_by}
        elif files:
            out = out.coalesce(files)
        out.write.format(self.fmt).options(**options).save(staging)
        target = f"{self.path}/{name}"
        if not fs.rename(self.spark, staging, target):
            raise RuntimeError(f"could not commit {target}")
        return target
