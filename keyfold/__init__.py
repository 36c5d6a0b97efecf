"""Denormalize source tables into one wide row per entity with Spark, and publish the result safely."""

from keyfold.plans.config import Config, Paths, load_config
from keyfold.plans.division import (
    Contribution,
    Division,
    Domain,
    JoinedLookup,
    SqlQuery,
)
from keyfold.plans.workspace import Workspace
from keyfold.run import Run
from keyfold.serving.settings import Index, Serving

__all__ = [
    "Config",
    "Contribution",
    "Division",
    "Domain",
    "Index",
    "JoinedLookup",
    "Paths",
    "Run",
    "Serving",
    "SqlQuery",
    "Workspace",
    "load_config",
]
