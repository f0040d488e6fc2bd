"""Binary OpenStreetMap extracts (``.osm.pbf``) as a Spark Python data source.

The driver reads only the block headers of each file (a length, a small
header message, then a skip over the block) and groups the blocks into input
partitions of roughly ``blockBytes`` each.  Executors open their file, seek
to their blocks, inflate and decode them, and yield element rows in the
element schema.  Work therefore splits by block ranges across and within
files, and the result does not depend on how the writer cut its blocks.

Files are opened through ``pyarrow.fs``, so local paths and any filesystem
pyarrow supports (object stores, HDFS with its client library) work alike.

Nodes may be dense or plain.  Edit metadata that a file lacks reads as NULL,
and so do the uid and user of anonymous edits, which files mark with uid 0.
"""

from __future__ import annotations

import datetime as _dt
import struct
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from storey.model import ELEMENT_SCHEMA
from storey.session import ship_package

EPOCH = _dt.datetime(1970, 1, 1)


# ---------------------------------------------------------------------------
# protobuf decoding


def _varint(buf: bytes, pos: int):
    result = 0
    shift = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, pos
        shift += 7


def _signed64(v: int) -> int:
    return v - (1 << 64) if v >= (1 << 63) else v


def _zigzag(v: int) -> int:
    return (v >> 1) ^ -(v & 1)


def fields(buf: bytes):
    """``(field, wire_type, value)`` of a protobuf message; length-delimited values as bytes."""
    pos = 0
    n = len(buf)
    while pos < n:
        key, pos = _varint(buf, pos)
        f, w = key >> 3, key & 7
        if w == 0:
            v, pos = _varint(buf, pos)
        elif w == 2:
            ln, pos = _varint(buf, pos)
            v = buf[pos:pos + ln]
            pos += ln
        elif w == 1:
            v = buf[pos:pos + 8]
            pos += 8
        elif w == 5:
            v = buf[pos:pos + 4]
            pos += 4
        else:
            raise ValueError(f"unsupported wire type {w}")
        yield f, w, v


def packed(buf: bytes) -> list[int]:
    out = []
    pos = 0
    n = len(buf)
    while pos < n:
        v, pos = _varint(buf, pos)
        out.append(v)
    return out


def _packed_sint(buf: bytes) -> list[int]:
    return [_zigzag(v) for v in packed(buf)]


def _delta(values: list[int]) -> list[int]:
    out = []
    acc = 0
    for v in values:
        acc += v
        out.append(acc)
    return out


# ---------------------------------------------------------------------------
# blocks


def block_index(handle) -> list[tuple[int, int, str]]:
    """``(offset, length, type)`` of every block in an open file, reading headers only."""
    out = []
    pos = 0
    while True:
        head = handle.read(4)
        if len(head) < 4:
            return out
        (hlen,) = struct.unpack(">I", head)
        header = handle.read(hlen)
        btype, size = "", 0
        for f, _, v in fields(header):
            if f == 1:
                btype = v.decode("utf-8")
            elif f == 3:
                size = v
        start = pos + 4 + hlen
        out.append((start, size, btype))
        handle.seek(start + size)
        pos = start + size


def _inflate(blob: bytes) -> bytes:
    raw = None
    for f, _, v in fields(blob):
        if f == 1:
            raw = v
        elif f == 3:
            raw = zlib.decompress(v)
    if raw is None:
        raise ValueError("unsupported blob compression")
    return raw


def _info(buf: bytes):
    """``version, timestamp, changeset, uid, user string``; None where the file has no such field."""
    found = {f: v for f, _, v in fields(buf)}
    uid = found.get(4)
    if uid is not None and uid >= 1 << 31:
        uid -= 1 << (64 if uid >= 1 << 63 else 32)
    ts, changeset = (None if found.get(f) is None else _signed64(found[f]) for f in (2, 3))
    return found.get(1), ts, changeset, uid, found.get(5)


def decode_block(data: bytes):
    """Element rows (tuples in the element schema) of one OSMData block."""
    strings: list[str] = []
    groups = []
    gran, lat_off, lon_off, date_gran = 100, 0, 0, 1000
    for f, _, v in fields(data):
        if f == 1:
            strings = [s.decode("utf-8") for ff, _, s in fields(v) if ff == 1]
        elif f == 2:
            groups.append(v)
        elif f == 17:
            gran = v
        elif f == 19:
            lat_off = _signed64(v)
        elif f == 20:
            lon_off = _signed64(v)
        elif f == 18:
            date_gran = v

    def edit(version, ts, changeset, uid, sid):
        """``version, ts, changeset, uid, user`` of an element; anonymous edits have no uid and user."""
        ts = None if ts is None else EPOCH + _dt.timedelta(milliseconds=ts * date_gran)
        named = uid is not None and uid > 0
        return version, ts, changeset, uid if named else None, strings[sid] if named and sid is not None else None

    degrees = lambda lon, lat: ((lon_off + gran * lon) / 1e9, (lat_off + gran * lat) / 1e9)
    for g in groups:
        for f, _, v in fields(g):
            if f == 2:
                yield from _dense(v, strings, degrees, edit)
            elif f in _KINDS:
                yield _single(v, _KINDS[f], strings, degrees, edit)


_KINDS = {1: "node", 3: "way", 4: "relation"}
_MEMBER_TYPES = ["node", "way", "relation"]


def _dense(buf, strings, degrees, edit):
    found = {f: v for f, _, v in fields(buf)}
    ids, lats, lons = (_delta(_packed_sint(found.get(f, b""))) for f in (1, 8, 9))
    kv = packed(found.get(10, b""))
    info = {f: v for f, _, v in fields(found.get(5, b""))}
    # versions are plain numbers, the other columns differences; a file may lack any of them
    columns = [(packed(info[f]) if f == 1 else _delta(_packed_sint(info[f]))) if info.get(f) else [None] * len(ids) for f in range(1, 6)]
    k = 0
    for nid, lon, lat, *meta in zip(ids, lons, lats, *columns):
        tags = {}
        while k < len(kv) and kv[k] != 0:
            tags[strings[kv[k]]] = strings[kv[k + 1]]
            k += 2
        k += 1
        yield (nid, "node", *edit(*meta), *degrees(lon, lat), tags, None, None)


def _single(buf, kind, strings, degrees, edit):
    """A plain node, a way or a relation."""
    found = {f: v for f, _, v in fields(buf)}
    tags = {strings[a]: strings[b] for a, b in zip(packed(found.get(2, b"")), packed(found.get(3, b"")))}
    meta = edit(*_info(found.get(4, b"")))
    if kind == "node":
        return (_zigzag(found[1]), kind, *meta, *degrees(_zigzag(found[9]), _zigzag(found[8])), tags, None, None)
    eid = _signed64(found[1])
    if kind == "way":
        return (eid, kind, *meta, None, None, tags, _delta(_packed_sint(found.get(8, b""))), None)
    ids, types = _delta(_packed_sint(found.get(9, b""))), packed(found.get(10, b""))
    members = [(_MEMBER_TYPES[t], m, strings[r]) for t, m, r in zip(types, ids, packed(found.get(8, b"")))]
    return (eid, kind, *meta, None, None, tags, None, members)


# ---------------------------------------------------------------------------
# data source


class _Blocks(InputPartition):
    def __init__(self, path: str, blocks: list[tuple[int, int]]):
        self.path = path
        self.blocks = blocks


def _local(path: str) -> str:
    """A plain local path from ``file:`` URIs (``file:/x``, ``file:///x``)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def _open(path: str):
    from pyarrow import fs

    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), _local(path)
    return fs.FileSystem.from_uri(path)


def _list_files(path: str) -> list[str]:
    from pyarrow import fs

    filesystem, inner = _open(path)
    info = filesystem.get_file_info(inner)
    prefix = path[: len(path) - len(inner)] if "://" in path and not path.startswith("file:") else ""
    if info.type == fs.FileType.File:
        return [path]
    selector = fs.FileSelector(inner, recursive=True)
    return sorted(prefix + i.path for i in filesystem.get_file_info(selector) if i.type == fs.FileType.File and i.path.endswith(".pbf"))


class _Reader(DataSourceReader):
    def __init__(self, path: str, block_bytes: int):
        self.path = path
        self.block_bytes = block_bytes

    def partitions(self):
        parts = []
        for f in _list_files(self.path):
            filesystem, inner = _open(f)
            with filesystem.open_input_file(inner) as handle:
                index = block_index(handle)
            current, size = [], 0
            for offset, length, btype in index:
                if btype != "OSMData":
                    continue
                current.append((offset, length))
                size += length
                if size >= self.block_bytes:
                    parts.append(_Blocks(f, current))
                    current, size = [], 0
            if current:
                parts.append(_Blocks(f, current))
        return parts or [_Blocks("", [])]

    def read(self, partition: _Blocks):
        if not partition.blocks:
            return
        filesystem, inner = _open(partition.path)
        with filesystem.open_input_file(inner) as handle:
            for offset, length in partition.blocks:
                handle.seek(offset)
                yield from decode_block(_inflate(handle.read(length)))


class OsmPbfDataSource(DataSource):
    """``spark.read.format("osmpbf").load(path)``: elements of every ``.pbf`` file under ``path``."""

    @classmethod
    def name(cls) -> str:
        return "osmpbf"

    def schema(self):
        return ELEMENT_SCHEMA

    def reader(self, schema):
        return _Reader(self.options["path"], int(self.options.get("blockBytes", 8 * 1024 * 1024)))


def read_osm_pbf(spark: SparkSession, path: str, block_bytes: int = 8 * 1024 * 1024) -> DataFrame:
    """Elements of the binary extract files under ``path``, with the declared element schema."""
    spark.dataSource.register(OsmPbfDataSource)
    return spark.read.format("osmpbf").option("blockBytes", str(block_bytes)).load(path)


def read_osm_pbf_blocks(spark: SparkSession, path: str) -> DataFrame:
    """``file, offset, size, type, element_count`` of every block in the binary extract files under ``path``.

    ``offset`` and ``size`` cover the whole block, with its length prefix and
    header.  One task lists the blocks of a file from their headers alone; the
    blocks are then spread over all tasks to count their elements, so one
    large file is counted in parallel.
    """
    ship_package(spark)

    def list_blocks(batches):
        for batch in batches:
            for file in batch["file"]:
                filesystem, inner = _open(file)
                with filesystem.open_input_file(inner) as handle:
                    index = pd.DataFrame(block_index(handle), columns=["body", "length", "type"])
                end = index["body"] + index["length"]
                offset = end.shift(fill_value=0)
                yield index.assign(file=file, offset=offset, size=end - offset)

    def count_elements(batches):
        for batch in batches:
            counts = []
            for file, body, length, kind in zip(batch["file"], batch["body"], batch["length"], batch["type"]):
                data = kind == "OSMData"
                counts.append(sum(1 for _ in _Reader(file, 0).read(_Blocks(file, [(body, length)]))) if data else 0)
            yield batch[["file", "offset", "size", "type"]].assign(element_count=counts)

    files = spark.createDataFrame([(f,) for f in _list_files(path)], "file string").repartition("file")
    blocks = files.mapInPandas(list_blocks, "file string, offset long, size long, type string, body long, length long")
    return blocks.repartition("file", "offset").mapInPandas(count_elements, "file string, offset long, size long, type string, element_count long")
