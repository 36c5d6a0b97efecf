"""Analyze rolling window contents for any run date and window length without building a lookup.

A run includes a key if one of its rows landed before the run and is dated within the window. All run dates
and window lengths are computed in a single pass over the driving source.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.times import first_run_date_after, run_date_at, timestamp_literal
from keyfold.operators.joins import enrich_by_foreign_key
from keyfold.operators.reports import calendar_days, aggregate_by_subject, total
from keyfold.operators.rows import LANDED_AT, drop_null_keys, in_window, union_all
from keyfold.quality.keys import flag_near_matches
from keyfold.run import Run
from keyfold.serving.reads import REQUEST_ID, deduplicate_requests


@dataclass(frozen=True)
class DrivingSource:
    """The raw rows that determine which entities exist, with their ``key`` and the window's date column."""

    rows: DataFrame
    key: str
    date_column: str

    def sizes_against(
        self, previous_run: Run, candidate_runs: Sequence[Run]
    ) -> DataFrame:
        """Compare each candidate's ``current_rows`` with an earlier run's ``previous_rows``, by ``window_days``."""
        membership_df = self._held_by([previous_run, *candidate_runs])
        count_aggs = {
            run.window_days: {
                "previous_rows": F.count_if("held_0"),
                "current_rows": F.count_if(f"held_{i}"),
            }
            for i, run in enumerate(candidate_runs, start=1)
        }
        return aggregate_by_subject(membership_df, "window_days", count_aggs)

    def size_history(
        self, start_date: date, end_date: date, window_days: int
    ) -> DataFrame:
        """Count the active, added and expired keys for each run date from ``start_date`` to ``end_date``.

        Each row keeps its key active for an interval of run dates. Intervals are reduced to one per key and start
        date before the window functions merge them, and only the boundaries of the merged intervals are counted.
        """
        baseline_date = start_date - timedelta(1)
        intervals_df = (
            drop_null_keys(self.rows, self.key)
            .filter(in_window(self.date_column, window_days + 1, start_date))
            .groupBy(
                self.key,
                F.greatest(first_run_date_after(LANDED_AT), F.lit(baseline_date)).alias(
                    "start"
                ),
            )
            .agg(F.date_add(F.max(self.date_column), window_days + 1).alias("stop"))
            .filter(
                (F.col("start") < F.col("stop")) & (F.col("start") <= F.lit(end_date))
            )
        )
        key_window = Window.partitionBy(self.key).orderBy("start")
        max_stop = F.max("stop").over(
            key_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        previous_max_stop = F.max("stop").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        boundaries_df = intervals_df.select(
            F.when(previous_max_stop >= F.col("start"), None)
            .otherwise(F.col("start"))
            .alias("entered"),
            F.when(F.lead("start").over(key_window) <= max_stop, None)
            .otherwise(max_stop)
            .alias("left"),
        )
        calendar_df = calendar_days(
            self.rows.sparkSession, baseline_date, end_date, "run_date"
        )
        events_df = union_all(
            [
                boundaries_df.unpivot([], ["entered", "left"], "move", "run_date"),
                calendar_df,
            ]
        )
        daily_df = (
            events_df.filter(F.col("run_date") <= F.lit(end_date))
            .groupBy("run_date")
            .agg(
                *(
                    F.count_if(F.col("move") == event).alias(f"{event}_rows")
                    for event in ("entered", "left")
                )
            )
        )
        active_count = F.sum(F.expr("entered_rows - left_rows")).over(
            Window.orderBy("run_date")
        )
        history_df = daily_df.select(
            "run_date", active_count.alias("driving_rows"), "entered_rows", "left_rows"
        )
        return history_df.filter(F.col("run_date") > baseline_date)

    def window_tradeoff(
        self, requests_df: DataFrame, run_date: date, windows: Sequence[int]
    ) -> DataFrame:
        """Return the lookup size on ``run_date`` and the hit rate on past requests for each window length."""
        membership_df = self._held_by([Run(run_date, days) for days in windows])
        count_aggs = {
            days: {"lookup_rows": F.count_if(f"held_{i}")}
            for i, days in enumerate(windows)
        }
        hit_aggs = {
            days: {
                "requests": total("requests"),
                "hits": total("requests", _is_within_window("date_then", days)),
            }
            for days in windows
        }
        report_df = aggregate_by_subject(membership_df, "window_days", count_aggs).join(
            aggregate_by_subject(
                self._state_when_asked(self._asked(requests_df)),
                "window_days",
                hit_aggs,
            ),
            "window_days",
        )
        return report_df.withColumn("hit_share", F.try_divide("hits", "requests"))

    def miss_reasons(self, requests_df: DataFrame, window_days: int) -> DataFrame:
        """Return the ``run_date`` that served each request and its ``outcome``: a hit or the reason for the miss."""
        deduped_df = self._asked(requests_df)
        states_df = flag_near_matches(
            self._state_when_asked(deduped_df), self.rows, self.key
        )
        outcome = (
            F.when(_is_within_window("date_then", window_days), "hit")
            .when(_is_within_window("date_ever", window_days), "not_yet_loaded")
            .when(F.col("known"), "out_of_window")
            .when(F.col("near_match"), "mistyped")
            .otherwise("unknown")
        )
        outcomes_df = states_df.select(self.key, "run_date", outcome.alias("outcome"))
        return enrich_by_foreign_key(
            deduped_df, outcomes_df, [self.key, "run_date"], REQUEST_ID
        ).drop(self.key)

    def _held_by(self, runs: Sequence[Run]) -> DataFrame:
        """Return one row per candidate key, with a ``held_N`` flag that is true if ``runs[N]`` includes it."""
        min_date = min(run.window_start for run in runs)
        flags = [
            in_window(self.date_column, run.window_days, run.run_date)
            & (F.col(LANDED_AT) < timestamp_literal(run.loaded_at))
            for run in runs
        ]
        candidates_df = drop_null_keys(self.rows, self.key).filter(
            F.col(self.date_column) >= F.lit(min_date)
        )
        return candidates_df.groupBy(self.key).agg(
            *(F.max(flag).alias(f"held_{i}") for i, flag in enumerate(flags))
        )

    def _asked(self, requests_df: DataFrame) -> DataFrame:
        deduped_df = deduplicate_requests(requests_df, self.key, "requested_at")
        return deduped_df.select(
            REQUEST_ID, self.key, run_date_at("requested_at").alias("run_date")
        )

    def _state_when_asked(self, requests_df: DataFrame) -> DataFrame:
        """For each requested key and run date, return the key's latest date as of that run and over all time.

        Both inputs are first aggregated to one row per key and run date, so the number of dates bounds the size
        of each window partition.
        """
        landed_df = drop_null_keys(self.rows, self.key).select(
            self.key,
            first_run_date_after(LANDED_AT).alias("run_date"),
            self.date_column,
            F.lit(True).alias("known"),
        )
        daily_df = (
            union_all([landed_df, requests_df])
            .groupBy(self.key, "run_date")
            .agg(
                F.count(REQUEST_ID).alias("requests"),
                F.max(self.date_column).alias("latest"),
                F.max("known").alias("known"),
            )
        )
        key_window = Window.partitionBy(self.key).orderBy("run_date")
        unbounded_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return daily_df.select(
            self.key,
            "run_date",
            "requests",
            F.max("latest").over(key_window).alias("date_then"),
            F.max("latest").over(unbounded_window).alias("date_ever"),
            F.max("known").over(unbounded_window).alias("known"),
        ).filter("requests > 0")


def _is_within_window(date_column: str, window_days: int) -> Column:
    return F.col(date_column) >= F.date_sub("run_date", window_days)
