"""Readers of delivered files: CSV tables and the attributes of a boundary file."""

from __future__ import annotations

import json

from riskpanel.sources.tables import read_csv_table, read_feature_attributes


def test_csv_fields_keep_quotes_and_line_breaks(spark, tmp_path):
    path = tmp_path / "dictionary.csv"
    path.write_text('indicator_slug,description\nmean-rain,"Mean rain,\nso-called ""normal"""\nmax-rain,\n', encoding="utf-8")
    rows = {r.indicator_slug: r.description for r in read_csv_table(spark, str(path)).collect()}
    assert rows == {"mean-rain": 'Mean rain,\nso-called "normal"', "max-rain": None}
    typed = read_csv_table(spark, str(path), "indicator_slug string, description string")
    assert typed.count() == 2


def test_boundary_attributes_are_one_row_a_feature(spark, tmp_path):
    names = ["A", None, 'a "properties" b', "line\nbreak", "é"] * 40
    features = [{"type": "Feature", "geometry": {"type": "Point", "coordinates": [i, 1.5]}, "properties": {"object_id": f"18-001-{i}", "hq": h}} for i, h in enumerate(names)]
    for indent in (None, 1):
        path = tmp_path / f"units{indent}.geojson"
        path.write_text(json.dumps({"type": "FeatureCollection", "name": "units", "features": features}, indent=indent), encoding="utf-8")
        rows = {r.object_id: r.hq for r in read_feature_attributes(spark, str(path), "object_id string, hq string").collect()}
        assert rows == {f["properties"]["object_id"]: f["properties"]["hq"] for f in features}


def test_one_boundary_file_is_read_by_several_tasks(spark, tmp_path):
    features = [{"type": "Feature", "properties": {"object_id": str(i), "hq": "x" * 200}, "geometry": None} for i in range(2000)]
    path = tmp_path / "large.geojson"
    path.write_text(json.dumps({"type": "FeatureCollection", "features": features}), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        read = read_feature_attributes(spark, str(path), "object_id string")
        assert read.rdd.getNumPartitions() > 3
        assert sorted(int(r.object_id) for r in read.collect()) == list(range(2000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
