"""Reports over both feeds, and refreshed stars, against brute force."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest

from skyledger.plans import delay_star, publish, star_refresh
from skyledger.sources.tables import read_table
from tests.conftest import data_dir


def test_refresh_keeps_keys(spark):
    folder = data_dir("odd")
    landed = read_table(spark, folder, "delay_stats")
    first = delay_star.write_delay_star(spark, landed.where("year < 2015"), tempfile.mkdtemp(prefix="first-"))
    second = star_refresh.refresh_delay_star(spark, first.paths, landed.where("year > 2010"), tempfile.mkdtemp(prefix="second-"))
    third = star_refresh.refresh_delay_star(spark, second.paths, landed.where("year > 2010"), tempfile.mkdtemp(prefix="third-"))
    for dim in delay_star.DELAY_DIMENSIONS:
        old, new, same = (spark.read.parquet(star.paths[dim.name]) for star in (first, second, third))
        assert old.exceptAll(new).count() == 0
        assert same.exceptAll(new).count() == 0 and same.count() == new.count()
        if dim.key:
            assert [r[0] for r in new.select(dim.key).orderBy(dim.key).collect()] == list(range(1, new.count() + 1))
    facts = [spark.read.parquet(star.paths["flight_fact_tab"]) for star in (second, third)]
    assert facts[0].exceptAll(facts[1]).count() == 0 and facts[0].count() == facts[1].count()
    expected = delay_star.delay_star_rows(delay_star.clean_delay_causes(landed.where("year > 2010")))
    assert facts[0].count() == expected.count()


def _folder(spark, downloads: str) -> str:
    """A data folder with the odd history and the downloads that meet a condition; calls share the folder."""
    folder = f"{spark.conf.get('spark.skyledger.outputDir')}/refreshed"
    odd = data_dir("odd")
    read_table(spark, odd, "delay_stats").write.mode("overwrite").parquet(f"{folder}/delay_stats.parquet")
    read_table(spark, odd, "delay_csv_lines").where(downloads).write.mode("overwrite").parquet(f"{folder}/delay_csv_lines.parquet")
    return folder


def test_refreshes_with_other_downloads_keep_all_keys(spark):
    names = [r[0] for r in read_table(spark, data_dir("odd"), "delay_csv_lines").select("file_name").distinct().orderBy("file_name").collect()]
    given: dict = {}
    for part in (names[: len(names) // 2], names[len(names) // 2 :], names):
        quoted = ", ".join(f"'{n}'" for n in part)
        fact = star_refresh.delay_star_refresh(spark, _folder(spark, f"file_name in ({quoted})"))
        assert fact.count() > 0
        for dim in (delay_star.DIM_TIME, delay_star.DIM_CARRIER, delay_star.DIM_AIRPORT):
            members = {(dim.name, *r[:2]): r[2] for r in spark.table(f"aviation.{dim.name}").collect()}
            assert len(set(members.values())) == len(members)
            assert all(members[k] == v for k, v in given.items() if k[0] == dim.name)
            given |= members


def test_published_stars_are_sound(spark):
    links = publish.published_star_check(spark, data_dir("odd")).collect()
    assert len(links) == 9 and all(r.orphan_rows == r.repeated_keys == 0 and r.fact_rows > 0 for r in links)
