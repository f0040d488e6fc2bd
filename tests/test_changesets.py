"""Which edit sessions are behind a changed feature, on made-up elements."""

from datetime import datetime

from storey.model import CHANGE_SCHEMA, ELEMENT_SCHEMA
from storey.operators.changes import review_of_changesets, store_with_changes
from storey.operators.elements import latest_elements

RELATION = -(10**17) - 1


def test_changesets_behind_features(spark):
    def row(kind, number, version=1, changeset=1, refs=None, members=None):
        return number, kind, version, datetime(2024, 1, changeset), changeset, 1, "u", 0.0, 0.0, {}, refs, members

    elements = [row("node", n) for n in range(1, 8)] + [
        row("way", 1, refs=[1, 2]), row("way", 2, refs=[3, 4]), row("way", 3, 5, refs=[7]), row("relation", 1, members=[("way", 2, "outer"), ("relation", 1, "")]),
    ]
    changes = [
        (1, "modify", *row("node", 1, 2, 10)),  # moves way 1
        (1, "modify", *row("way", 1, 2, 11, refs=[2, 5])),  # which drops node 1 and takes node 5
        (2, "modify", *row("node", 5, 2, 12)),
        (2, "modify", *row("node", 5, 2, 12)),  # replayed
        (2, "delete", *row("node", 3, 2, 13)),  # was in way 2, so in the relation
        (3, "modify", *row("node", 6, 2, 14)),  # in no feature
        (3, "modify", *row("way", 3, 4, 15, refs=[7])),  # late: the store is newer
        (3, "modify", *row("node", 2, 2, 16)),  # beaten by the next one
        (4, "modify", *row("node", 2, 3, 17)),
    ]
    before = spark.createDataFrame(elements, ELEMENT_SCHEMA)
    store = store_with_changes(before, spark.createDataFrame(changes, CHANGE_SCHEMA))
    diff = [("indoor_polygon", -1, "modified"), ("poi_polygon", -1, "created"), ("indoor_polygon", RELATION, "deleted")]
    got = review_of_changesets(spark.createDataFrame(diff, "table_name string, osm_id long, change string"), latest_elements(before), store).collect()
    assert {r.changeset: (r.changes, r.created, r.modified, r.deleted, r.last_ts.day) for r in got} == {
        10: (1, 1, 1, 0, 10), 11: (1, 1, 1, 0, 11), 12: (1, 1, 1, 0, 12), 13: (1, 0, 0, 1, 13), 14: (1, 0, 0, 0, 14), 17: (1, 1, 1, 0, 17),
    }
