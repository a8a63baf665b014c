"""Feed checks on small made-up inputs with answers worked out by hand."""

from __future__ import annotations

from cumulus.plans.feed_checks import disagreements, gaps

REGION = "province_state string, country_region string, lat double, lon double, "


def test_regions_that_files_lack(spark):
    schema = REGION + "d20200122 bigint, d20200123 bigint"
    both = [(None, "Alfa", 1.0, 2.0, 1, 2)]
    frames = {"confirmed": spark.createDataFrame(both * 2 + [("P", "Beta", 10.5, 0.0, 7, None)], schema),
              "deaths": spark.createDataFrame(both + [("P", "Beta", 10.5, 0.0, 3, 4)], schema),
              "recovered": spark.createDataFrame(both + [("P", "Beta", 10.5001, 0.0, None, None), (None, "Gama", None, None, 5, 6)], schema)}
    assert {tuple(r) for r in disagreements(frames).collect()} == {
        ("P", "Beta", 10.5, 0.0, True, True, False, 7, 4, None, True),
        ("P", "Beta", 10.5001, 0.0, False, False, True, None, None, None, True),
        (None, "Gama", None, None, False, False, True, None, None, 6, False)}


def test_names_without_a_match(spark):
    confirmed = spark.createDataFrame([(None, "Alfa", 0.0, 0.0, 5)] * 2 + [("P", "Alfa", 1.0, 1.0, 2), (None, "Betania", 0.0, 0.0, None),
                                                                           (None, "Ox", 0.0, 0.0, 1)], REGION + "d20200122 bigint")
    codes = spark.createDataFrame([("Alfa",), ("Betania, Rep.",), ("Betan",), (None,)], "name string")
    population = spark.createDataFrame([("ALFA land",), ("Betania",), ("Oxen",)], "country_name string")
    borders = spark.createDataFrame([(("Alpha",),), (("Betania",),), (("Betanien",),), (("Ox",),)], "properties struct<ADMIN: string>")
    fixes = spark.createDataFrame([("population_alias", "Oxen", "Ox"), ("map_alias", "Alfa", "Alpha"),
                                   ("promote_territory", "P", "Betanien")], "fix_set string, match_value string, new_value string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in gaps(confirmed, codes, population, borders, fixes).collect()}
    assert got == {("Betania", "lookup"): (0, "Betan", 3 / 5), ("Ox", "lookup"): (1, None, None),
                   ("Alfa", "population"): (7, "ALFA land", 2 / 7)}
