"""Worked cases and properties of the catalogue, nearest search, plot and fold operators.

Rows are built in each test; names, links and coordinates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.functions.dates import complete_partial_date, full_date
from cumulus.functions.folds import fold_divide, fold_product, fold_subtract, fold_sum
from cumulus.operators.density import bandwidth, density_stats, kernel_density, kernel_density_binned
from cumulus.operators.nearest import build_index, nearest
from cumulus.operators.quantiles import group_quantiles
from cumulus.operators.spatial import box_cells, box_pairs, index_points, near_pairs
from cumulus.plans import catalogue, plots, repairs
from cumulus.plans.recommend import probes_from_links, similar


def test_explicit_share_and_rate(spark):
    rows = ([("rock", i == 0) for i in range(10)] + [("rap", i < 3) for i in range(4)]
            + [("jazz", False) for _ in range(5)])
    songs = spark.createDataFrame(rows, "Genre string, explicit boolean")
    shares = {r.genre: (r.share, r.rank) for r in catalogue.explicit_shares(songs).collect()}
    assert shares == {"rap": (0.75, 1), "rock": (0.25, 2)}
    rates = {r.genre: r.rate for r in catalogue.explicit_rates(songs).collect()}
    assert rates == {"rock": 0.1, "rap": 0.75, "jazz": 0.0}


def test_strict_browse_bounds(spark):
    rows = [("pop", d, "day", ms, False) for ms, d in ((100000, "2000-01-02"), (150000, "2000-01-03"), (200000, "2000-01-04"))]
    songs = spark.createDataFrame(rows, "Genre string, release_date string, release_date_precision string, "
                                        "duration_ms bigint, explicit boolean")
    view = catalogue.catalogue_view(songs)
    kept = catalogue.browse(view, dur_from=100, dur_to=200, date_from="2000-01-01", date_to="2000-01-05").collect()
    assert [r.duration_s for r in kept] == [150.0]
    kept = catalogue.browse(view, dur_from=0, dur_to=300, date_from="2000-01-02", date_to="2000-01-05").collect()
    assert [r.duration_s for r in kept] == [150.0, 200.0]
    assert catalogue.browse(view, genres=[]).count() == 0


def test_partial_dates(spark):
    df = spark.createDataFrame([("1999", "year"), ("1999-03", "month"), ("1999-03-05", "day")],
                               "t string, p string")
    out = df.select(full_date(complete_partial_date(F.col("t"), F.col("p"))).alias("d")).collect()
    assert [r.d for r in out] == [dt.date(1999, 1, 1), None, dt.date(1999, 3, 5)]


def test_nearest_ties_and_nulls(spark):
    items = spark.createDataFrame([("1", 3.0, 4.0), ("2", 4.0, 3.0), ("3", None, 0.0)], "id string, a double, b double")
    probes = spark.createDataFrame([(7, 0.0, 0.0)], "request_id long, a double, b double")
    best = nearest(build_index(items, ["a", "b"], ["id"]), probes, "request_id").first()
    assert (best.id, best.distance) == ("1", 5.0)


def test_nearest_equals_brute_force(spark):
    rng = random.Random(7)
    items = [(str(i), rng.choice([0.1, 0.2, rng.random()]), rng.uniform(-20, 0), rng.random()) for i in range(600)]
    probes = [(j, rng.random(), rng.uniform(-25, 5), rng.random()) for j in range(60)] + [(99, 0.5, -10.0, 0.5)] * 3
    idf = spark.createDataFrame(items, "id string, a double, l double, c double")
    pdf = spark.createDataFrame(probes, "request_id long, a double, l double, c double")
    got = {r.request_id: (r.id, r.distance) for r in
           nearest(build_index(idf, ["a", "l", "c"], ["id"], rows_per_cell=16), pdf, "request_id").collect()}
    for rid, a, l, c in probes:
        want = min(((math.sqrt((a - x) ** 2 + (l - y) ** 2 + (c - z) ** 2), i) for i, x, y, z in items))
        assert got[rid][0] == want[1] and got[rid][1] == pytest.approx(want[0])


@pytest.mark.parametrize("k,rows_per_cell", [(1, 20), (7, 20), (7, 3), (7, 10_000), (900, 50)])
def test_k_nearest_equal_brute_force(spark, k, rows_per_cell):
    # A third of the items share one place, others lie on a line, in a dense corner or far off.
    rng = random.Random(k)
    places = [(0.5, 0.5)] * 150 + [(0.25, rng.choice([0, 1, 2])) for _ in range(80)] + [(rng.random() / 50, rng.random() / 50) for _ in range(150)]
    places += [(rng.uniform(-9, 9), rng.random()) for _ in range(60)] + [(1e6, 0.0)]
    items = [(f"i{n:03d}", float(a), float(b)) for n, (a, b) in enumerate(places)] + [("null", None, 0.0), ("nan", math.nan, 0.0)]
    probes = [(n, *place) for n, place in enumerate(rng.sample(places, 20) + [(7.0, 7.0), (0.5, 0.5), (-1e7, 3.0)])]
    index = build_index(spark.createDataFrame(items, "id string, a double, b double"), ["a", "b"], ["id"], rows_per_cell)
    asked = spark.createDataFrame([*((n, float(a), float(b)) for n, a, b in probes), (99, None, 1.0)], "q long, a double, b double")
    got = sorted((r.q, r["rank"], r.id, r.distance) for r in nearest(index, asked, "q", k, digits=9).collect())
    want = []
    for q, a, b in probes:
        far = sorted((round(math.sqrt((a - x) ** 2 + (b - y) ** 2), 9), i) for i, x, y in items[:-2])
        want += [(q, n + 1, i, d) for n, (d, i) in enumerate(far[:k])]
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], abs=2e-9)


def test_nearest_of_no_items_or_probes(spark):
    some = spark.createDataFrame([(1, 2.0)], "id long, a double")
    none = some.where("false")
    assert nearest(build_index(none, ["a"], ["id"]), some.withColumnRenamed("id", "q"), "q").count() == 0
    assert nearest(build_index(some, ["a"], ["id"]), none.withColumnRenamed("id", "q"), "q").count() == 0


def test_similar_songs_skip_the_song_itself(spark):
    # Twelve songs sound alike, one of them is listed twice; one more lies apart and one is incomplete.
    names = ", ".join(f"{f} double" for f in catalogue.AUDIO_FEATURES)
    rows = [(f"s{n:02d}", "pop", *[0.5] * 7) for n in range(12)] + [("s03", "rock", *[0.9] * 7), ("t", "pop", *[0.6] * 7), ("u", "pop", None, *[0.5] * 6)]
    got = similar(spark.createDataFrame(rows, f"id string, Genre string, {names}")).collect()
    lists = {}
    for r in sorted(got, key=lambda r: (r.id, r["rank"])):
        lists.setdefault(r.id, []).append((r.similar_id, r.distance))
    alike = [f"s{n:02d}" for n in range(12)]
    assert set(lists) == {*alike, "t"}
    assert all(lists[i] == [(j, 0.0) for j in alike if j != i][:10] for i in alike)
    assert lists["t"] == [(j, round(math.sqrt(7 * 0.1 ** 2), 9)) for j in alike[:10]]


def test_group_quantiles_with_one_large_group(spark):
    rng = random.Random(4)
    rows = [("large", rng.choice([rng.random(), 0.5, -3.0])) for _ in range(3000)] + [("pair", 1.0), ("pair", 2.0), ("one", 5.0), ("one", None),
            ("none", None), (None, 4.0), (None, 6.0), ("same", 7.0), ("same", 7.0), ("same", 9.0)]
    df = spark.createDataFrame(rows, "artist string, v double")
    values = {}
    for g, v in rows:
        if v is not None:
            values.setdefault(g, []).append(v)
    for prob in (0.0, 0.5, 0.9, 1.0):
        got = {r.artist: r["quantile"] for r in group_quantiles(df, "artist", "v", prob).collect()}
        assert got == pytest.approx({g: np.quantile(v, prob) for g, v in values.items()})


def test_probe_from_link(spark):
    # A link with seven audio features set, and one made up for the test with odd parameters.
    url = ("http://example.test/?danceability=0.7&liveness=0.11&energy=0.9&loudness=-16"
           "&speechiness=0.3&acousticness=0.2&instrumentalness=0.9")
    odd = "http://example.test/app?Energy=0.2&energy=%2E5&energy=0.9&loudness=+-3+&liveness=abc&x=1#energy=0.1"
    req = spark.createDataFrame([(1, url), (2, odd), (3, "http://example.test/")], "request_id long, url string")
    ranges = {f: (-60.0, 60.0, 0.25) for f in catalogue.AUDIO_FEATURES}
    got = {r.request_id: r for r in probes_from_links(req, ranges).collect()}
    assert (got[1].danceability, got[1].liveness, got[1].energy, got[1].loudness) == (0.7, 0.11, 0.9, -16.0)
    assert (got[2].energy, got[2].loudness, got[2].liveness) == (0.5, -3.0, 0.25)
    assert got[3].energy == 0.25


def _events(spark, rows):
    return spark.createDataFrame(rows, "event_id long, session_id long, plot_id long, ts timestamp, "
                                       "received_at timestamp, action string, x double, y double, "
                                       "x2 double, y2 double")


def test_selection_click_brush_dblclick(spark):
    # Points a=1, b=2, c=3 on one plot; a made-up session clicks a, brushes b and c, double-clicks b.
    points = spark.createDataFrame([(1, 7, 1.0, 10.0), (2, 7, 2.0, 20.0), (3, 7, 3.0, 30.0)],
                                   "point_id long, plot_id long, x double, y double")
    t = [dt.datetime(2026, 3, 2, 10, m) for m in range(4)]
    ev = _events(spark, [(10, 5, 7, t[0], t[0], "click", 1.0, 10.0, None, None),
                         (11, 5, 7, t[1], t[1], "brush", 1.5, 15.0, 3.5, 35.0),
                         (12, 5, 7, t[2], t[2], "dblclick", 2.0, 20.0, None, None),
                         (12, 5, 7, t[2], t[3], "dblclick", 2.0, 20.0, None, None)])
    sel = sorted(r.point_id for r in plots.selection(ev.dropDuplicates(["event_id"]), points).collect())
    assert sel == [1, 3]


def test_selection_table_union_all(spark):
    points = spark.createDataFrame([(1, 7, 1.0, 10.0), (2, 7, 2.0, 20.0)], "point_id long, plot_id long, x double, y double")
    t = [dt.datetime(2026, 3, 2, 10, m) for m in range(3)]
    ev = _events(spark, [(10, 5, 7, t[0], t[0], "click", 2.0, 20.0, None, None),
                         (11, 5, 7, t[1], t[1], "brush", 0.5, 5.0, 2.5, 25.0)])
    rows = sorted((r.source, r.point_id) for r in plots.table_rows(ev, points).collect())
    assert rows == [("brush", 1), ("brush", 2), ("click", 2)]


def test_grid_joins_equal_brute_force(spark):
    rng = random.Random(3)
    pts = [(i, rng.choice([1, 2]), round(rng.uniform(1.5, 5.5), 3), round(rng.uniform(10, 34), 2)) for i in range(400)]
    pts += [(1000, 1, pts[0][2], pts[0][3]), (1001, 1, None, None)]
    evs = [(j, rng.choice([1, 2]), rng.uniform(1.5, 5.5), rng.uniform(10, 34)) for j in range(150)]
    evs += [(500, 1, pts[0][2] + 5 * 0.007, pts[0][3])]
    pdf = spark.createDataFrame(pts, "point_id long, plot_id long, x double, y double")
    edf = spark.createDataFrame(evs, "event_id long, plot_id long, x double, y double")
    got = {(r.event_id, r.point_id) for r in near_pairs(edf, pdf, 0.007, 0.06, 5.0).collect()}
    want = {(e, p) for e, pe, ex, ey in evs for p, pp, px, py in pts
            if pe == pp and px is not None and math.hypot((px - ex) / 0.007, (py - ey) / 0.06) <= 5.0}
    assert got == want
    boxes = [(j, rng.choice([1, 2]), *sorted(rng.uniform(1, 6) for _ in range(2)),
              *sorted(rng.uniform(8, 36) for _ in range(2))) for j in range(80)]
    bdf = spark.createDataFrame(boxes, "event_id long, plot_id long, x0 double, x1 double, y0 double, y1 double")
    got = {(r.event_id, r.point_id) for r in box_pairs(bdf, pdf).collect()}
    want = {(e, p) for e, pe, x0, x1, y0, y1 in boxes for p, pp, px, py in pts
            if pe == pp and px is not None and x0 <= px <= x1 and y0 <= py <= y1}
    assert got == want


def test_boxes_meet_few_cells_despite_an_outlier(spark):
    # A dense plot with one point far off: boxes over the gap meet next to nothing, whatever the plot spans.
    rng = random.Random(8)
    points = [(n, 1, rng.random(), rng.random()) for n in range(4000)] + [(5000, 1, 1e9, 1e9)] + [(6000 + n, 2 + n, 0.5, 0.5) for n in range(50)]
    boxes = [(1, 1, 0.5, 0.6, 0.5, 0.6), (2, 1, 2.0, 9e8, -1.0, 9e8), (3, 1, -9.0, 2e9, -9.0, 2e9), (4, 30, 0.0, 1.0, 0.0, 1.0), (5, 99, 0.0, 1.0, 0.0, 1.0)]
    index = index_points(spark.createDataFrame(points, "point_id long, plot_id long, x double, y double"))
    asked = spark.createDataFrame(boxes, "event_id long, plot_id long, x0 double, x1 double, y0 double, y1 double")
    cells = {r.event_id: r["count"] for r in box_cells(asked, index.tree).groupBy("event_id").count().collect()}
    assert cells[1] <= 12 and cells.get(2, 0) <= 1 and cells[3] <= 130 and cells[4] == 1 and 5 not in cells
    found = {r.event_id: r["count"] for r in box_pairs(asked, index).groupBy("event_id").count().collect()}
    assert found == {1: sum(0.5 <= x <= 0.6 and 0.5 <= y <= 0.6 for _, p, x, y in points if p == 1), 3: 4001, 4: 1}


def test_a_box_over_a_crowded_plot_travels_to_few_cells(spark):
    points = spark.range(20000).selectExpr("id as point_id", "1L as plot_id", "id % 200 / 1d as x", "id div 200 / 1d as y")
    box = spark.createDataFrame([(1, 1, -1.0, 300.0, -1.0, 300.0)], "event_id long, plot_id long, x0 double, x1 double, y0 double, y1 double")
    index = index_points(points)
    assert box_cells(box, index.tree).count() <= 16 and box_pairs(box, index).count() == 20000


@pytest.mark.parametrize("nums,expected", [
    ([100, 5, 2], (107, 93, 1000.0, 10.0)), ([1, 0], (1, 1, 0.0, None)), ([], (0, None, 1.0, None)),
    ([9223372036854775807, 1], (None, 9223372036854775806, 9.223372036854776e18, 9.223372036854776e18))])
def test_folds(spark, nums, expected):
    df = spark.createDataFrame([(nums,)], "nums array<bigint>")
    r = df.select(fold_sum(F.col("nums")), fold_subtract(F.col("nums")), fold_product(F.col("nums")),
                  fold_divide(F.col("nums"))).first()
    assert tuple(r) == expected


def test_density_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(200, 30, 300), np.full(20, 180.0), rng.normal(400, 5, 40)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = sorted(kernel_density(df, "v").collect())
    stats = density_stats(df, "v")
    h = bandwidth(stats)
    q75, q25 = np.percentile(values, [75, 25])
    assert h == pytest.approx(0.9 * min(values.std(ddof=1), (q75 - q25) / 1.34) * len(values) ** -0.2)
    xs = values.min() - 3 * h + np.arange(512) * (values.max() - values.min() + 6 * h) / 511
    dens = np.exp(-((xs[:, None] - values[None, :]) / h) ** 2 / 2).sum(1) / (len(values) * h * math.sqrt(2 * math.pi))
    assert [r.i for r in got] == list(range(512))
    assert np.allclose([r.x for r in got], xs) and np.allclose([r.density for r in got], dens, rtol=1e-9, atol=1e-15)
    assert np.trapezoid(dens, xs) == pytest.approx(1.0, abs=1e-3)
    binned = sorted(kernel_density_binned(df, "v").collect())
    assert max(abs(a.density - b.density) for a, b in zip(binned, got)) <= 1e-3 * dens.max()


def test_density_needs_two_values(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "v double")
    assert kernel_density(df, "v").count() == 0


def test_browse_options(spark):
    rows = [("pop", "2000-01", "month", 150000, False), ("pop", "2000-01-02", "day", 100000, True),
            ("rock", "2000-01-05", "day", 200000, False)]
    songs = spark.createDataFrame(rows, "Genre string, release_date string, release_date_precision string, "
                                        "duration_ms bigint, explicit boolean")
    strict = catalogue.browse(catalogue.catalogue_view(songs)).count()
    loose = catalogue.browse(catalogue.catalogue_view(songs), inclusive=True).count()
    months = catalogue.browse(catalogue.catalogue_view(songs, complete_months=True), inclusive=True)
    assert (strict, loose, months.count()) == (0, 2, 3)
    assert catalogue.browse(catalogue.catalogue_view(songs), inclusive=True, explicit="true").count() == 1


def test_reshape_helpers(spark):
    from cumulus.operators.reshape import (conform_schema, fill_zero, fix_set, override_by_key,
                                           project_columns, recode_values)
    from pyspark.sql import types as T
    df = spark.createDataFrame([("A", None, 1), ("B", "x", None)], "Country string, Province string, n long")
    out = conform_schema(df, {"Country": "country_region", "Province": "province_state"},
                         T.StructType([T.StructField("province_state", T.StringType()),
                                       T.StructField("country_region", T.StringType()),
                                       T.StructField("n", T.DoubleType())]))
    assert out.columns == ["province_state", "country_region", "n"] and out.schema["n"].dataType == T.DoubleType()
    assert project_columns(out, drop=["n", "absent"]).columns == ["province_state", "country_region"]
    assert [r.n for r in fill_zero(df, ["n"]).orderBy("Country").collect()] == [1, 0]
    # Made-up correction lists, including a repeated copy of one row.
    fixes = spark.createDataFrame([("alias", "A", "Alpha"), ("alias", "A", "Alpha"), ("terr", "x", "Xland")],
                                  "fix_set string, match_value string, new_value string")
    rec = recode_values(df, "Country", fix_set(fixes, "alias")).orderBy("n").collect()
    assert sorted(r.Country for r in rec) == ["Alpha", "B"] and len(rec) == 2
    over = override_by_key(df, "Province", "Country", fix_set(fixes, "terr")).collect()
    assert sorted(r.Country for r in over) == ["A", "Xland"]


def test_point_states_travel_by_block(spark, sf0001):
    states = plots.point_states(plots.plot_events(spark, sf0001), plots.plot_points(spark, sf0001))
    plan = states._jdf.queryExecution().sparkPlan().toString()
    unfolded = plan.split("inline(points", 1)[0]
    assert unfolded != plan and "Join" not in unfolded  # nothing is joined, so nothing shuffled, once points are single rows


def test_salting_does_not_change_point_states(spark, sf001):
    events = plots.plot_events(spark, sf001, unique=False)
    points = plots.plot_points(spark, sf001)
    one = plots.point_states(events, points, spread=1)
    many = plots.point_states(events, points, spread=16)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_later_page_is_a_slice_of_the_full_order(spark, sf001):
    page = catalogue.song_table_page(spark, sf001, order="duration_s", descending=False, offset=10, n=7).collect()
    view = catalogue.catalogue_view(catalogue.read_songs(spark, sf001))
    rows = catalogue.browse(view).select("id", "Genre", "Title", "Artist", "duration_s").collect()
    full = sorted(rows, key=lambda r: (r.duration_s is None, r.duration_s, r.Title, r.Artist, r.Genre, r.id))
    assert [r.position for r in page] == list(range(11, 18))
    assert [(r.id, r.Genre) for r in page] == [(r.id, r.Genre) for r in full[10:17]]


def test_exact_quantiles(spark):
    from cumulus.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.normal(0, 1, 3000).round(2), np.zeros(500), [7.5] * 3])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, "v", probs)
    assert got == pytest.approx(list(np.percentile(values, [p * 100 for p in probs])), rel=1e-12, abs=1e-12)


def test_pairs_exactly_at_the_radius(spark):
    """Coordinates rounded to 3 decimals, many of them exactly 5 pixels apart on an axis."""
    from cumulus.operators.spatial import near_pairs
    points = [(i, 1, round(0.175 + 0.035 * (i % 9), 3), round(1 + 0.3 * (i // 9), 3)) for i in range(81)]
    events = [(i, 1, round(x + dx, 3), round(y + dy, 3)) for i, (_, _, x, y) in enumerate(points)
              for dx, dy in [((0.035, 0), (0, 0.3), (-0.035, 0))[i % 3]]]
    got = near_pairs(spark.createDataFrame(events, "event_id long, plot_id long, x double, y double"),
                     spark.createDataFrame(points, "point_id long, plot_id long, x double, y double"), 0.007, 0.06, 5.0)
    want = {(e, p) for e, _, x, y in events for p, _, px, py in points
            if (((px - x) / 0.007) ** 2 + ((py - y) / 0.06) ** 2) ** 0.5 <= 5.0}
    assert {(r.event_id, r.point_id) for r in got.collect()} == want


def test_versions_of_one_song(spark):
    rows = [("a", "pop", "Neon", "Tavi", 10), ("b", "pop", " NEON (feat. Tavi)", "tavi feat. Ilo", 30), ("c", "pop", "Ne\u0301on -  Remastered", "TAVI", 30),
            ("c", "rock", "Other", "Other", 99), ("d", "pop", "Neon", "Someone", 5), ("e", "pop", "(Intro)", "Tavi", 1), ("f", "pop", "[Intro]", "Tavi", 1)]
    songs = spark.createDataFrame(rows, "id string, Genre string, Title string, Artist string, popularity long")
    got = {r.id: (r.song_id, r.versions) for r in catalogue.versions(songs).collect()}
    assert got == {"a": ("b", 3), "b": ("b", 3), "c": ("b", 3), "d": ("d", 1), "e": ("e", 1), "f": ("f", 1)}


def test_repaired_counters(spark):
    days = [dt.date(2021, 8, d) for d in range(1, 6)]
    confirmed, recovered = [3, None, 9, 7, 8], [2, 5, 0, 0, None]
    rows = [(None, "X", 1.0, None, d, c, None, r) for d, c, r in zip(days, confirmed, recovered)]
    rows += [("P", "X", 1.0, None, days[0], None, 0, 0), ("P", "X", 1.0, None, days[1], 4, 1, 0)]
    panel = spark.createDataFrame(rows, "province_state string, country_region string, lat double, lon double, date date, "
                                        "confirmed long, deaths long, recovered long")
    out = repairs.repaired(panel).orderBy(F.col("province_state").asc_nulls_first(), "date").collect()
    assert [r.confirmed for r in out] == [3, 3, 7, 7, 8, 0, 4] and [r.new_confirmed for r in out] == [0, 0, 4, 0, 1, 0, 4]
    assert [r.recovered for r in out] == [2, 5, 5, 5, 5, 0, 0] and [r.new_recovered for r in out] == [0, 3, 0, 0, 0, 0, 0]
    assert [r.deaths for r in out] == [None] * 5 + [0, 1] and [r.new_deaths for r in out] == [None] * 5 + [0, 1]
