"""TOML configuration loading. Files are deep-merged, with later files overriding earlier ones."""

import pkgutil
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path

from keyfold.errors import ConfigError
from keyfold.plans.division import (
    Contribution,
    Division,
    Domain,
    JoinedLookup,
    Query,
    SqlQuery,
)
from keyfold.run import Run
from keyfold.serving.settings import Index, Serving
from keyfold.sources.csv_lines import Source

QUERY_FORMS = ("function", "sql", "sql_file")


@dataclass(frozen=True)
class Paths:
    """Storage locations for incoming CSV files, warehouse tables, export shards and live tables."""

    csv: str
    warehouse: str
    exports: str
    serving: str

    @classmethod
    def under(cls, root: str) -> "Paths":
        return cls(
            f"{root}/csv", f"{root}/warehouse", f"{root}/exports", f"{root}/serving"
        )


@dataclass(frozen=True)
class Config:
    """Configuration for a nightly run. ``refresh`` lists the divisions to run, in order."""

    window_days: int
    sources: Sequence[Source]
    divisions: Mapping[str, Division]
    refresh: Sequence[str]
    paths: Paths | None = None

    def __post_init__(self):
        for name in self.refresh:
            self.division(name)

    def division(self, name: str) -> Division:
        if name not in self.divisions:
            raise ConfigError(
                f"no division {name}; there are: {', '.join(self.divisions)}"
            )
        return self.divisions[name]

    def source(self, name: str) -> Source:
        for source in self.sources:
            if source.name == name:
                return source
        raise ConfigError(f"no source {name}")

    def run(self, run_date: date, label: str = "") -> Run:
        return Run(run_date, self.window_days, label)


def load_config(*config_files: str | Path) -> Config:
    """Load and merge configuration files, and validate that every division is fully defined."""
    settings: dict = {}
    for path in map(Path, config_files):
        try:
            _apply_overrides(
                settings, tomllib.loads(path.read_text(encoding="utf-8")), path.parent
            )
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"cannot read {path}: {error}") from error
    try:
        return _parse_config(**settings)
    except TypeError as error:
        raise ConfigError(f"missing or unknown setting: {error}") from error


def _apply_overrides(settings: dict, overrides: Mapping, base_dir: Path) -> None:
    if any(form in overrides for form in QUERY_FORMS):
        for form in QUERY_FORMS:
            settings.pop(form, None)
    for name, value in overrides.items():
        if name == "sql_file":
            settings["sql"] = (base_dir / value).read_text(encoding="utf-8")
        elif isinstance(value, dict):
            if not isinstance(settings.get(name), dict):
                settings[name] = {}
            _apply_overrides(settings[name], value, base_dir)
        else:
            settings[name] = value


def _parse_config(
    window_days,
    domains,
    divisions,
    sources=None,
    refresh=None,
    serving=None,
    paths=None,
) -> Config:
    all_domains = {
        name: _parse_domain(**settings) for name, settings in domains.items()
    }
    return Config(
        window_days=window_days,
        sources=[
            Source(name, **settings) for name, settings in (sources or {}).items()
        ],
        divisions={
            name: _parse_division(name, all_domains, serving or {}, **conf)
            for name, conf in divisions.items()
        },
        refresh=list(divisions) if refresh is None else refresh,
        paths=Paths(**paths) if paths else None,
    )


def _query(function: str | None = None, sql: str | None = None) -> Query:
    if (function is None) == (sql is None):
        raise ConfigError(f"a query needs exactly one of: {', '.join(QUERY_FORMS)}")
    try:
        return SqlQuery(sql) if function is None else pkgutil.resolve_name(function)
    except (ImportError, AttributeError, ValueError) as error:
        raise ConfigError(f"cannot find the function {function}: {error}") from error


def _parse_domain(schema: str | None = None, **query) -> Domain:
    return Domain(_query(**query), schema)


def _parse_serving(indexes=(), **settings) -> Serving:
    return Serving(indexes=[Index(**index) for index in indexes], **settings)


def _parse_division(
    name,
    all_domains,
    default_serving,
    key,
    driving_domain,
    domains,
    lookup=None,
    stamped=True,
    serving=None,
    **kwargs,
) -> Division:
    undefined_domains = [
        domain for domain in (driving_domain, *domains) if domain not in all_domains
    ]
    if undefined_domains:
        raise ConfigError(
            f"division {name} names undefined domains: {', '.join(undefined_domains)}"
        )
    return Division(
        name=name,
        key=key,
        domains={domain: all_domains[domain] for domain in domains},
        driving_domain=driving_domain,
        lookup=(
            _query(**lookup)
            if lookup
            else _parse_joined_lookup(key, driving_domain, domains, stamped)
        ),
        serving=_parse_serving(**(default_serving | (serving or {}))),
        **kwargs,
    )


def _parse_joined_lookup(
    key: str, driving_domain: str, domains: Mapping, stamped: bool
) -> JoinedLookup:
    if not isinstance(domains, Mapping) or driving_domain not in domains:
        raise ConfigError(
            "without a lookup query, list the columns to take from each domain, the driving one too"
        )
    contributions = {
        domain: Contribution(domain, **({"key": key} | settings))
        for domain, settings in domains.items()
    }
    driving = contributions.pop(driving_domain)
    return JoinedLookup(driving, list(contributions.values()), stamped)
