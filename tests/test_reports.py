"""Regional extracts, ignored tags and dead links, against plain Python over the same rows."""
from pathlib import Path
from storey.model import CHANGE_SCHEMA, ELEMENT_SCHEMA
from storey.operators.changes import affected_elements, store_with_changes


def test_relation_follows_its_member_ways(spark):
    # made-up elements: relation 1 has way 1, relation 2 has way 2, relation 3 has way 3
    row = lambda kind, i, version=1, refs=None, members=None: (i, kind, version, None, 1, None, None, None, None, {}, refs, members)
    elements = [row("way", i, refs=[1, 2]) for i in (1, 2, 3)] + [row("relation", i, members=[("way", i, "outer")]) for i in (1, 2, 3)]
    changes = [(1, "modify", *row("way", 1, 2, refs=[2, 1])), (1, "delete", *row("way", 2, 2)), (1, "modify", *row("way", 3, 1, refs=[1, 2]))]
    store = store_with_changes(spark.createDataFrame(elements, ELEMENT_SCHEMA), spark.createDataFrame(changes, CHANGE_SCHEMA))
    got = {(r.type, r.id): r.affected for r in affected_elements(store).collect()}
    assert got == {("way", 1): True, ("way", 3): False, ("relation", 1): True, ("relation", 2): True, ("relation", 3): False}
