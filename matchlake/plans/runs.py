"""Ingestion run ids and manifest helpers."""

import re
import secrets
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, to_json

from matchlake.sources import schemas

RUN_ID_TIME_FORMAT = "%Y%m%dT%H%M%SZ"


@dataclass(frozen=True)
class Run:
    """An ingestion run. The id is prefixed with the start time, so resuming needs only the id."""

    run_id: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\d{8}T\d{6}Z(-[\w-]+)?", self.run_id):
            raise ValueError(f"{self.run_id!r} is not a run id.")

    @classmethod
    def start(
        cls, started_at: datetime | None = None, suffix: str | None = None
    ) -> Self:
        """Create a run. ``started_at`` defaults to now, ``suffix`` to eight random hex digits."""
        timestamp = (
            (started_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime(RUN_ID_TIME_FORMAT)
        )
        suffix = secrets.token_hex(4) if suffix is None else suffix
        return cls(f"{timestamp}-{suffix}" if suffix else timestamp)

    @property
    def started_at(self) -> datetime:
        return datetime.strptime(
            self.run_id.partition("-")[0], RUN_ID_TIME_FORMAT
        ).replace(tzinfo=UTC)

    @property
    def ingest_date(self) -> date:
        return self.started_at.date()

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this run's metadata columns: ``run_id``, ``ingested_at`` and ``ingest_date``."""
        return df.withColumns(
            {
                "run_id": lit(self.run_id),
                "ingested_at": lit(self.started_at),
                "ingest_date": lit(self.ingest_date),
            }
        )


def with_manifest_times(
    runs: DataFrame, started_at: datetime, completed_at: datetime
) -> DataFrame:
    """Add ISO 8601 start and completion timestamps and the ``ingest_date`` partition column."""
    start_utc = started_at.astimezone(UTC)
    return runs.withColumns(
        {
            "started_at": lit(start_utc.isoformat()),
            "completed_at": lit(
                max(start_utc, completed_at.astimezone(UTC)).isoformat()
            ),
            "ingest_date": lit(start_utc.date()),
        }
    )


def manifest_json() -> Column:
    """Serialize a manifest row to its stored JSON format."""
    return to_json(struct(*schemas.RUN_MANIFESTS))
