"""Appending commands to the command logs.

Published commands get the log positions after all existing ones.  They are written aside first.  A single
small file then reserves their range of positions and puts them in order after every earlier
publication; only after that are they moved into the logs.  If another publisher was faster, the commands
are numbered anew.  A publication is known by its name, so repeating one adds nothing, and finishes what
an earlier attempt left half done.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold import schemas
from keyfold.sources import logs, uploads
from keyfold.sources.store import Store


class CommandLogs:
    """The command logs of ``data_dir``, with what is published to them kept in ``store``."""

    def __init__(self, spark: SparkSession, data_dir: str, store: Store):
        self.spark = spark
        self.data_dir = data_dir
        self.store = store

    def read(self, entity: str) -> DataFrame:
        """The whole log of ``entity``: ``seq``, ``ts``, ``key`` and ``value``."""
        log = logs.read_commands(self.spark, self.data_dir, entity)
        published = self.published(entity)
        return log if published is None else log.unionByName(published)

    def published(self, entity: str, name: str | None = None) -> DataFrame | None:
        """The commands that were published, all or those of one publication; None if there are none."""
        folders = [f"publication-{n}" for n, record in enumerate(self._records()) if name in (None, record["name"])]
        paths = [self.store.path("logs", entity, f) for f in folders if self.store.exists("logs", entity, f)]
        return self.spark.read.schema(schemas.command_log(schemas.ENTITY_VALUE[entity])).parquet(*paths) if paths else None

    def _records(self) -> list[dict]:
        return [json.loads(self.store.read_text("publications", f)) for f in sorted(self.store.files("publications")) if f.endswith(".json")]

    def next_seq(self, records: list[dict]) -> int:
        """The position after all commands of the given logs and of all publications."""
        last = [logs.read_commands(self.spark, self.data_dir, e).agg(F.max("seq")).first()[0] for e in uploads.ENTITIES]
        return max([0, *(n for n in last if n is not None), *(r["last"] for r in records)]) + 1

    def publish(self, name: str, commands: DataFrame) -> bool:
        """Append commands in the layout of ``uploads.published``, by (received, upload_id).

        Returns False if a publication of this name is in the logs already.
        """
        records = self._records()
        done = [n for n, r in enumerate(records) if r["name"] == name]
        while not done:
            first, draft = self.next_seq(records), f"draft-{uuid.uuid4().hex}"
            numbered = self.store.materialize(draft, uploads.with_seq(commands, first))
            for entity, log in uploads.command_logs(numbered).items():
                log.write.parquet(self.store.path("drafts", draft, entity))
            record = {"name": name, "first": first, "last": first + numbered.count() - 1, "draft": draft}
            self.store.discard(draft)
            if self.store.put_text(json.dumps(record), "publications", f"{len(records):09d}.json"):
                self._finish(len(records), record)
                return True
            records = self._records()
            done = [n for n, r in enumerate(records) if r["name"] == name]
        self._finish(done[0], records[done[0]])
        return False

    def _finish(self, number: int, record: dict) -> None:
        for entity in uploads.ENTITIES:
            if self.store.exists("drafts", record["draft"], entity):
                self.store.move(("drafts", record["draft"], entity), ("logs", entity, f"publication-{number}"))
