"""Marts that can be published as registered tables in the gold layer."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from examlake.concurrency import map_concurrently
from examlake.plans.layers.gold import ensure_gold, gold_table
from examlake.plans.marts.counts import (
    count_by_age_and_sex,
    count_by_city_codes,
    count_by_school_and_city,
)
from examlake.plans.marts.scores import extract_complete_scores, mean_scores_by_state
from examlake.sources.dataset import read_year
from examlake.sources.lake import Lake
from examlake.sources.tables import Table


@dataclass(frozen=True)
class Mart:
    """A table derived solely from the gold table."""

    name: str
    compute: Callable[[DataFrame], DataFrame]
    by_year: bool = False

    def table(self, lake: Lake) -> Table:
        """Return the mart's table in the given lake."""
        get_table = lake.table_by_year if self.by_year else lake.table
        return get_table(lake.gold, self.name)

    def publish(self, lake: Lake) -> DataFrame:
        """Compute the mart from the registered gold table, store it and register it."""
        return self.table(lake).publish(self.compute(gold_table(lake).read()))

    def republish(self, lake: Lake) -> None:
        """Recompute an existing mart, keeping it readable during the rewrite."""
        self.table(lake).rewrite(lambda _: self.compute(gold_table(lake).read()))


AGE_SEX = Mart("mart_age_sex", count_by_age_and_sex, by_year=True)
STATE_SCORES = Mart("mart_state_scores", mean_scores_by_state)
SCHOOL_CITY = Mart("mart_school_city", count_by_school_and_city)
CITY_CODES = Mart("mart_city_codes", count_by_city_codes)
COMPLETE_SCORES = Mart("complete_scores", extract_complete_scores)

STANDARD_MARTS = (AGE_SEX, STATE_SCORES)
ALL_MARTS = (*STANDARD_MARTS, SCHOOL_CITY, CITY_CODES, COMPLETE_SCORES)


def publish_marts(lake: Lake, marts: Sequence[Mart] = STANDARD_MARTS) -> None:
    """Publish marts concurrently from the stored gold table, e.g. after a merge or yearly load."""
    gold_table(lake).register()
    map_concurrently(lake.spark, lambda mart: mart.publish(lake), marts)


def mart_age_sex(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish candidate counts by year, age band and sex from the gold table."""
    lake = lake or Lake.scratch(spark)
    ensure_gold(lake, read_year(spark, data_dir))
    return AGE_SEX.publish(lake).select("year", "faixa_etaria", "tp_sexo", "count")


def mart_state_scores(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish each state's five mean scores from the gold table."""
    lake = lake or Lake.scratch(spark)
    ensure_gold(lake, read_year(spark, data_dir))
    return STATE_SCORES.publish(lake)
