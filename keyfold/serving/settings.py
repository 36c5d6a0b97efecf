"""Serving configuration for a division."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Index:
    """A secondary index on the serving table. The entity key always has a unique index."""

    columns: Sequence[str]
    unique: bool = False


@dataclass(frozen=True)
class Serving:
    """Export and publish settings for a division's lookup table, and the limits of the serving store."""

    types: Mapping[str, str] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    indexes: Sequence[Index] = ()
    export_format: str = "parquet"
    rows_per_shard: int = 1_000_000
    shards_per_step: int = 10_000
    key_filter: bool = False
    tolerance: float = 0.01
    table_name: str | None = None
    database_url: str | None = field(default=None, repr=False)
    max_writers: int = 2
    database_deltas: bool = False

    @property
    def indexed_columns(self) -> list[str]:
        return [column for index in self.indexes for column in index.columns]
