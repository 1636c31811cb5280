"""Types of a feed's fields widen over deliveries, and everything loaded before stays readable.

The records are made up for the test.
"""

import json

import pytest

from tributary.sources import schemas
from tributary.sources.ingest import ingest_feeds, landing_dir, read_raw_table, start_ingest
from tributary.streaming.layout import Layout

FEED = "wms_inventory"


@pytest.mark.parametrize(
    ("first", "second", "kind", "read"),
    [
        (None, 2.5, "double", [None, 2.5]),
        (1, 2.5, "double", [1.0, 2.5]),
        (1, "few", "string", ["1", "few"]),
        (float("nan"), 3, "double", ["nan", 3.0]),
        (True, None, "boolean", [True, None]),
        (None, None, "string", [None, None]),
    ],
)
def test_types_widen_and_stay_readable(spark, tmp_path, first, second, kind, read):
    layout = Layout(str(tmp_path / "warehouse"))
    folder = tmp_path / landing_dir("", FEED).lstrip("/")
    folder.mkdir(parents=True)
    for n, value in enumerate((first, second)):
        (folder / f"{n}.json").write_text(json.dumps({"sku": f"s{n}", "level": value}) + "\n")
        ingest_feeds(spark, str(tmp_path), layout, (FEED,))
    assert dict(schemas.describe(schemas.current(spark, layout.schema_dir(FEED)))) == {"level": kind, "sku": "string"}
    rows = read_raw_table(spark, layout, FEED).orderBy("sku").collect()
    assert ["nan" if r.level != r.level else r.level for r in rows] == read
    assert all(r._corrupt_record is None for r in rows)


def test_two_warehouses_load_the_same_feed_at_once(spark, tmp_path):
    folder = tmp_path / landing_dir("", FEED).lstrip("/")
    folder.mkdir(parents=True)
    (folder / "1.json").write_text('{"sku": "s1", "level": 1}\n')
    layouts = [Layout(str(tmp_path / name)) for name in ("first", "second")]
    for query in [start_ingest(spark, str(tmp_path), layout, FEED) for layout in layouts]:
        query.awaitTermination()
    assert [read_raw_table(spark, layout, FEED).count() for layout in layouts] == [1, 1]
