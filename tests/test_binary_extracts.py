"""Blocks of binary extracts as other writers make them: plain nodes, and no edit metadata."""

from storey.sources.osm_pbf import decode_block


def _varint(n):
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + _varint(n >> 7)


def _number(field, n):
    return _varint(field << 3) + _varint(n)


def _bytes(field, data):
    return _varint(field << 3 | 2) + _varint(len(data)) + data


def _signed(n):
    return n * 2 if n >= 0 else -n * 2 - 1


STRINGS = _bytes(1, b"".join(_bytes(1, s) for s in (b"", b"level", b"2", b"mapper")))


def test_plain_node_with_metadata():
    info = _number(1, 4) + _number(2, 60) + _number(3, 9) + _number(4, 5) + _number(5, 3)
    node = _number(1, _signed(-7)) + _bytes(2, b"\1") + _bytes(3, b"\2") + _bytes(4, info) + _number(8, _signed(485000000)) + _number(9, _signed(-23000000))
    [row] = decode_block(STRINGS + _bytes(2, _bytes(1, node)))
    assert row[:3] == (-7, "node", 4) and row[3].minute == 1 and row[4:] == (9, 5, "mapper", -2.3, 48.5, {"level": "2"}, None, None)


def test_elements_without_metadata():
    dense = _bytes(1, bytes([2, 2])) + _bytes(8, bytes([0, 2])) + _bytes(9, bytes([0, 2]))
    way = _number(1, 3) + _bytes(8, bytes([2, 2]))
    rows = list(decode_block(STRINGS + _bytes(2, _bytes(2, dense)) + _bytes(2, _bytes(3, way))))
    none = (None,) * 5
    assert rows == [
        (1, "node", *none, 0.0, 0.0, {}, None, None),
        (2, "node", *none, 1e-7, 1e-7, {}, None, None),
        (3, "way", *none, None, None, {}, [1, 2], None),
    ]
