"""The short publication: districts carry their five classes and nothing else."""

from __future__ import annotations

from riskpanel.plans.district import PUBLISHED_CLASSES, class_publication_rows

CLASSES = [n for _, n in PUBLISHED_CLASSES]


def test_district_rows_carry_only_classes(spark):
    schema = "object_id string, timeperiod string, district string, crop_area double, " + ", ".join(f"{c} int" for c in CLASSES)
    units = spark.createDataFrame([
        ("27-001-00001", "2020_06", "amla", 4.0, 1, 1, 5, 2, 1),
        ("27-001-00002", "2020_06", None, 6.0, 2, 1, 5, 2, None),
        ("27-002-00001", "2020_06", "BELA", 1.0, 5, 1, 1, 4, 5),
        ("27-001-00001", "2020_07", "Amla", None, 3, 1, 3, 3, 3),
    ], schema)
    lookup = spark.createDataFrame([("27-001", "Amla")], "district_id string, district string")
    out = class_publication_rows(units, lookup)
    assert out.where("level = 'unit'").drop("level").exceptAll(units).isEmpty() and out.where("level = 'unit'").count() == 4
    got = {(r.object_id, r.timeperiod): (r.district, r.crop_area, *[r[c] for c in CLASSES]) for r in out.where("level = 'district'").collect()}
    # Means 1.5, 5 and 3 over the range 1.5 to 5 for hazard; a constant class takes the middle.
    assert got == {
        ("27-001", "2020_06"): ("Amla", None, 1, 3, 5, 1, 1),
        ("27-002", "2020_06"): (None, None, 5, 3, 1, 5, 5),
        ("27-001", "2020_07"): ("Amla", None, 3, 3, 3, 3, 3),
    }
