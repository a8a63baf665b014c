"""Stored tables: atomic replace, failed loads, and loading on file arrival."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pytest

from cumulus.plans import panel
from cumulus.sources.sinks import NoCommittedVersion, load_history, read_current, replace_table
from cumulus.sources.tables import read_table
from cumulus.streaming.arrival import arrival_log, load_on_arrival
from cumulus.streaming.loads import PANEL_INPUTS, panel_on_arrival, panel_on_arrival_job


def test_replace_is_versioned_and_audited(spark):
    target = tempfile.mkdtemp(prefix="cumulus-table-") + "/t"
    with pytest.raises(NoCommittedVersion):
        read_current(spark, target)
    assert replace_table(spark.range(5), target) == 5
    assert replace_table(spark.range(7), target) == 7
    assert read_current(spark, target).count() == 7
    assert sorted(r.rows for r in load_history(spark, target).collect()) == [5, 7]


def test_failed_load_keeps_old_table(spark, sf0001):
    target = tempfile.mkdtemp(prefix="cumulus-panel-") + "/panel"
    paths = panel.counter_paths(sf0001)
    rows = panel.store_panel(spark, paths, target)
    assert rows == read_current(spark, target).count()
    short = tempfile.mkdtemp(prefix="cumulus-short-")
    wide = read_table(spark, sf0001, "deaths_wide")
    wide.drop(wide.columns[-1]).write.parquet(os.path.join(short, "deaths_wide.parquet"))
    with pytest.raises(panel.HorizonMismatch):
        panel.store_panel(spark, {**paths, "deaths": os.path.join(short, "deaths_wide.parquet")}, target)
    assert read_current(spark, target).count() == rows
    assert load_history(spark, target).count() == 1


def _drop(landing, name, src, files):
    folder = os.path.join(landing, name)
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copytree(os.path.join(src, f), os.path.join(folder, f)) if os.path.isdir(os.path.join(src, f)) \
            else shutil.copy(os.path.join(src, f), os.path.join(folder, f))
        time.sleep(0.05)


def test_arrival_holds_incomplete_drops_and_loads_newest(spark, sf0001, sf001):
    landing = tempfile.mkdtemp(prefix="cumulus-landing-")
    state = tempfile.mkdtemp(prefix="cumulus-state-")
    target = os.path.join(state, "panel")
    files = [f"{t}.parquet" for t in sorted(PANEL_INPUTS)]
    _drop(landing, "drop1", sf0001, files)
    _drop(landing, "drop2", sf001, files[:2])
    panel_on_arrival_job(spark, landing, target, state + "/s")
    assert read_current(spark, target).count() == panel.panel_from_dir(spark, sf0001).count()
    time.sleep(1.1)
    _drop(landing, "drop3", sf001, files)      # newer complete drop
    _drop(landing, "drop2", sf001, files[2:])  # drop2 began earlier and completes last: skipped
    panel_on_arrival_job(spark, landing, target, state + "/s")
    log = {r.drop.rsplit("/", 1)[-1]: r.status for r in arrival_log(spark, state + "/s").collect()}
    assert log.get("drop1") == "loaded" and log.get("drop3") == "loaded" and "drop2" not in log
    assert read_current(spark, target).count() == panel.panel_from_dir(spark, sf001).count()
    panel_on_arrival_job(spark, landing, target, state + "/s")  # restart: nothing new to load
    assert arrival_log(spark, state + "/s").count() == 2


def test_arrival_rejects_misaligned_drop(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="cumulus-landing-")
    state = tempfile.mkdtemp(prefix="cumulus-state-")
    target = os.path.join(state, "panel")
    files = [f"{t}.parquet" for t in sorted(PANEL_INPUTS)]
    _drop(landing, "good", sf0001, files)
    panel_on_arrival_job(spark, landing, target, state + "/s")
    before = read_current(spark, target).count()
    bad = os.path.join(landing, "bad")
    os.makedirs(bad)
    for f in files:
        df = read_table(spark, sf0001, f[:-8])
        if f.startswith("deaths"):
            df = df.drop(df.columns[-1])
        df.write.parquet(os.path.join(bad, f))
    panel_on_arrival_job(spark, landing, target, state + "/s")
    statuses = {r.drop.rsplit("/", 1)[-1]: r.status for r in arrival_log(spark, state + "/s").collect()}
    assert statuses["bad"] == "rejected"
    assert read_current(spark, target).count() == before


def test_a_failed_load_is_tried_again_without_new_files(spark, tmp_path):
    landing, state, seen = str(tmp_path / "landing"), str(tmp_path / "state"), []
    spark.range(3).coalesce(1).write.parquet(f"{landing}/one/numbers.parquet")

    def load(paths):
        seen.append(paths)
        if len(seen) == 1:
            raise OSError("storage was away")  # made up for the test

    with pytest.raises(OSError):
        load_on_arrival(spark, landing, ["numbers"], state, load)
    load_on_arrival(spark, landing, ["numbers"], state, load)
    load_on_arrival(spark, landing, ["numbers"], state, load)
    assert len(seen) == 2 and seen[1]["numbers"].endswith("/one/numbers.parquet")
    assert [r.status for r in arrival_log(spark, state).collect()] == ["loaded"]


def test_a_folder_counts_once_its_writer_has_finished(spark, tmp_path):
    landing, state, seen = str(tmp_path / "landing"), str(tmp_path / "state"), []
    folder = tmp_path / "landing" / "one" / "numbers.parquet"
    spark.range(3).repartition(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(str(folder))
    load_on_arrival(spark, landing, ["numbers"], state, seen.append)
    assert seen == []
    (folder / "_SUCCESS").touch()
    load_on_arrival(spark, landing, ["numbers"], state, seen.append)
    assert len(seen) == 1


def test_a_folder_without_marker_counts_once_it_has_settled(spark, tmp_path):
    landing, state, seen = str(tmp_path / "landing"), str(tmp_path / "state"), []
    folder = tmp_path / "landing" / "one" / "numbers.parquet"
    spark.range(3).repartition(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(str(folder))
    for file in folder.iterdir():
        os.utime(file, (time.time() - 300,) * 2)
    (folder / "_temporary").mkdir()  # as another write leaves it while it goes on
    load_on_arrival(spark, landing, ["numbers"], state, seen.append)
    assert seen == []
    (folder / "_temporary").rmdir()
    load_on_arrival(spark, landing, ["numbers"], state, seen.append)
    assert len(seen) == 1


def test_panel_loads_from_settled_folders_without_markers(spark, tmp_path):
    for table in PANEL_INPUTS:
        folder = tmp_path / "landing" / f"{table}.parquet"
        (spark.createDataFrame([(None, "Alfa", 1.0, 2.0, 3)], "province_state string, country_region string, lat double, lon double, d20210501 long")
         .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(str(folder)))
        for file in folder.iterdir():
            os.utime(file, (time.time() - 300,) * 2)
    panel_on_arrival_job(spark, str(tmp_path / "landing"), str(tmp_path / "panel"), str(tmp_path / "state"))
    assert [(r.country_region, r.confirmed, r.recovered) for r in read_current(spark, str(tmp_path / "panel")).collect()] == [("Alfa", 3, 3)]


def test_panel_of_whole_tables_loads_at_once_without_markers(spark, tmp_path):
    for table in PANEL_INPUTS:
        (spark.createDataFrame([(None, "Alfa", 1.0, 2.0, 3)], "province_state string, country_region string, lat double, lon double, d20210501 long")
         .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(str(tmp_path / f"{table}.parquet")))
    assert [(r.country_region, r.confirmed, r.recovered) for r in panel_on_arrival(spark, str(tmp_path)).collect()] == [("Alfa", 3, 3)]


def test_csv_drops_store_the_same_tables(spark, tmp_path):
    # A made-up feed: text with a quote, a comma, a line break and outer spaces, an empty cell, a repeated row.
    days = "Province/State,Country/Region,Lat,Long,1/22/20,1/23/20\n"
    rows = ['" ""North"", upper\nhalf ",Beta,1.1,-2.5,{},\n', ',Alfa,,,1,2\n', ',Alfa,,,1,2\n']
    drop = tmp_path / "drop"
    drop.mkdir()
    for n, table in enumerate(panel.COUNTER_TABLES.values()):
        (drop / f"{table}.csv").write_text(days + "".join(rows).format(n))
    (drop / "population_wide.csv").write_text("Country Name,Country Code,2019,2020\nAlfa,ALF,5,6\nBeta,BET,7,\n")
    spark.createDataFrame([("Alfa", "AL", "EU")], "name string, alpha2 string, continent_code string").write.parquet(
        str(tmp_path / "country_codes.parquet"))
    spark.createDataFrame([], "fix_set string, match_value string, new_value string").write.parquet(
        str(tmp_path / "name_fixes.parquet"))
    target = str(tmp_path / "tables")
    assert panel.load_feed_drop(spark, str(drop), str(tmp_path), target) == {"panel": 4, "dimension": 2}
    got = {(r.province_state, r.country_region, r.lat, r.lon, r.date.day, r.confirmed, r.deaths, r.recovered,
            r.population, r.code) for r in panel.loaded_drop(spark, target).collect()}
    place = (' "North", upper\nhalf ', "Beta", 1.1, -2.5)
    assert got == {(*place, 22, 0, 1, 2, 0, "UNKNOWN"), (*place, 23, None, None, None, 0, "UNKNOWN"),
                   (None, "Alfa", None, None, 22, 1, 1, 1, 6, "AL"), (None, "Alfa", None, None, 23, 2, 2, 2, 6, "AL")}
    # The same drop arriving in a landing folder.
    panel_on_arrival_job(spark, str(tmp_path), str(tmp_path / "arrived"), str(tmp_path / "state"))
    assert read_current(spark, str(tmp_path / "arrived")).count() == 4
