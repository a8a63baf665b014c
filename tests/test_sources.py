"""Wide files read with a schema built from their own header, CSV and Parquet alike."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import types as T

from cumulus.operators.reshape import unpivot_days
from cumulus.sources.wide import day_columns, header_day, read_wide
from cumulus.sources.workbook import read_workbooks


def test_header_days():
    assert header_day("d20210912") == dt.date(2021, 9, 12)
    assert header_day("1/22/20") == dt.date(2020, 1, 22)
    assert header_day("Lat") is None


def test_csv_with_feed_headers(spark):
    # A made-up feed file: quoted names with commas, an empty cell, month/day/year headers.
    text = ('Province/State,Country/Region,Lat,Long,1/22/20,1/23/20,1/24/20\n'
            ',"Alfa, South",1.5,2.5,1,2,3\n'
            '"North, Upper",Beta,,,0,,7\n')
    folder = tempfile.mkdtemp(prefix="cumulus-csv-")
    path = os.path.join(folder, "confirmed.csv")
    with open(path, "w") as f:
        f.write(text)
    wide = read_wide(spark, path)
    assert wide.columns[:4] == ["province_state", "country_region", "lat", "lon"]
    assert [d for _, d in day_columns(wide)] == [dt.date(2020, 1, d) for d in (22, 23, 24)]
    rows = {r.country_region: r for r in wide.collect()}
    assert rows["Alfa, South"].province_state is None and rows["Alfa, South"].lat == 1.5
    assert rows["Beta"].province_state == "North, Upper" and rows["Beta"].lat is None
    long = unpivot_days(wide, ["province_state", "country_region"], "confirmed").collect()
    assert len(long) == 6
    assert [r.confirmed for r in long if r.country_region == "Beta"] == [0, None, 7]


def test_parquet_wide_keeps_its_header(spark, sf0001):
    wide = read_wide(spark, os.path.join(sf0001, "confirmed_wide.parquet"))
    days = day_columns(wide)
    assert len(days) == len(wide.columns) - 4 and days == sorted(days, key=lambda cd: cd[1])


def _workbook(folder, name, sheet, cells):
    """A minimal workbook, made up for the test: one sheet with rows of text cells."""
    main, rel = "http://schemas.openxmlformats.org/spreadsheetml/2006/main", "http://schemas.openxmlformats.org/"
    rows = "".join("<row>" + "".join(f'<c r="{chr(65 + i)}{n}" t="inlineStr"><is><t>{v}</t></is></c>' for i, v in enumerate(row))
                   + "</row>" for n, row in enumerate(cells, 1))
    with zipfile.ZipFile(os.path.join(folder, name), "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}officeDocument/2006/relationships"><sheets>'
                                      f'<sheet name="{sheet}" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{rel}package/2006/relationships">'
                                                 '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>')


def test_workbooks_name_the_file_that_lacks_a_sheet_or_column(spark, tmp_path):
    _workbook(tmp_path, "good.xlsx", "data", [["n", "name"], ["1", "one"], ["2", "two"]])
    schema = T.StructType().add("name", "string").add("n", "long")
    assert sorted(map(tuple, read_workbooks(spark, str(tmp_path), "data", schema).collect())) == [("one", 1), ("two", 2)]
    with pytest.raises(Exception, match="good.xlsx.*no column other"):
        read_workbooks(spark, str(tmp_path), "data", T.StructType().add("n", "long").add("other", "string")).collect()
    with pytest.raises(Exception, match="good.xlsx.*no sheet named"):
        read_workbooks(spark, str(tmp_path), "totals", schema).collect()
