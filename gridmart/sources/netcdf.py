"""A distributed scan of NetCDF classic files (CDF-1 and CDF-2) as cell rows.

Planning only lists the files and cuts each into parts by its size. The tasks read the
headers, and turn the box and time predicates that Spark pushes down into index ranges on
the coordinate axes, so they fetch only the bytes of the cells that the query needs. They
decode with NumPy (big-endian arrays, ``_FillValue``/``missing_value`` to NaN,
``scale_factor`` and ``add_offset``, CF time units) and hand Arrow record batches to Spark.

Files may lie on disk or in object storage, under the same addresses that Spark uses
(``s3a://`` included). NetCDF-4 (HDF5) files are not decoded here; the scan fails with a
clear message for them.

Register with ``spark.dataSource.register(NetCDFDataSource)``, enable
``spark.sql.python.filterPushdown.enabled`` for predicate pushdown, and read
with ``spark.read.format("netcdf").load(root)``.
"""

from __future__ import annotations

import re
import struct
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.types import StructType

from gridmart.sources import files

SCHEMA = "variable string, time0 timestamp_ntz, lat double, lon double, value float"

# NetCDF classic external types: code -> (NumPy big-endian dtype).
NC_TYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
_ABSENT, _DIMENSION, _VARIABLE, _ATTRIBUTE = 0, 10, 11, 12

# Bytes of a file that one task reads at most, before predicates narrow them down.
PART_BYTES = 64 * 1024 * 1024

TIME_NAMES = ("time0", "time")
LAT_NAMES = ("lat", "latitude")
LON_NAMES = ("lon", "longitude")

_UNIT_MICROS = {
    "microseconds": 1,
    "milliseconds": 1_000,
    "seconds": 1_000_000,
    "minutes": 60_000_000,
    "hours": 3_600_000_000,
    "days": 86_400_000_000,
}


class NetCDFFormatError(ValueError):
    """The file is not a NetCDF classic file this scan can decode."""


@dataclass
class NcVar:
    name: str
    dims: tuple[int, ...]
    attrs: dict
    nc_type: int
    vsize: int
    begin: int


@dataclass
class NcHeader:
    version: int
    numrecs: int
    dims: list[tuple[str, int]]
    attrs: dict
    variables: dict[str, NcVar]

    def record_size(self) -> int:
        rec = [v for v in self.variables.values() if self.is_record(v)]
        if len(rec) == 1:
            v = rec[0]
            return int(np.prod([self._len(d) for d in v.dims[1:]], dtype=np.int64)) * np.dtype(
                NC_TYPES[v.nc_type]
            ).itemsize
        return sum(v.vsize for v in rec)

    def _len(self, dim_id: int) -> int:
        name, n = self.dims[dim_id]
        return self.numrecs if n == 0 else n

    def is_record(self, var: NcVar) -> bool:
        return bool(var.dims) and self.dims[var.dims[0]][1] == 0

    def shape(self, var: NcVar) -> tuple[int, ...]:
        return tuple(self._len(d) for d in var.dims)


class _Cursor:
    def __init__(self, data: bytes, version: int = 1):
        self.data, self.pos, self.version = data, 0, version

    def take(self, n: int) -> bytes:
        if self.pos + n > len(self.data):
            raise EOFError
        out = self.data[self.pos : self.pos + n]
        self.pos += n
        return out

    def int32(self) -> int:
        return struct.unpack(">i", self.take(4))[0]

    def offset(self) -> int:
        return struct.unpack(">q" if self.version == 2 else ">i", self.take(8 if self.version == 2 else 4))[0]

    def name(self) -> str:
        n = self.int32()
        raw = self.take(n)
        self.take((4 - n % 4) % 4)
        return raw.decode("utf-8")

    def values(self, nc_type: int, n: int):
        dtype = np.dtype(NC_TYPES[nc_type])
        raw = self.take(n * dtype.itemsize)
        self.take((4 - (n * dtype.itemsize) % 4) % 4)
        if nc_type == 2:
            return raw.decode("utf-8", "replace").rstrip("\x00")
        arr = np.frombuffer(raw, dtype=dtype)
        return arr[0].item() if n == 1 else arr.astype(dtype.newbyteorder("=")).tolist()

    def attrs(self) -> dict:
        tag, n = self.int32(), self.int32()
        if tag == _ABSENT:
            return {}
        if tag != _ATTRIBUTE:
            raise NetCDFFormatError("bad attribute list")
        out = {}
        for _ in range(n):
            name = self.name()
            nc_type, count = self.int32(), self.int32()
            out[name] = self.values(nc_type, count)
        return out


def parse_header(data: bytes) -> NcHeader:
    """Parse a classic header from the leading bytes of a file (raises EOFError if short)."""
    if data[:3] != b"CDF":
        if data[:4] == b"\x89HDF":
            raise NetCDFFormatError("NetCDF-4/HDF5 files are not supported by this scan")
        raise NetCDFFormatError("not a NetCDF classic file")
    version = data[3]
    if version not in (1, 2):
        raise NetCDFFormatError(f"unsupported NetCDF classic version {version}")
    cur = _Cursor(data, version)
    cur.take(4)
    numrecs = cur.int32()
    tag, n = cur.int32(), cur.int32()
    dims = []
    if tag == _DIMENSION:
        for _ in range(n):
            dims.append((cur.name(), cur.int32()))
    attrs = cur.attrs()
    tag, n = cur.int32(), cur.int32()
    variables = {}
    if tag == _VARIABLE:
        for _ in range(n):
            name = cur.name()
            ndims = cur.int32()
            dim_ids = tuple(cur.int32() for _ in range(ndims))
            vattrs = cur.attrs()
            nc_type, vsize = cur.int32(), cur.int32()
            begin = cur.offset()
            variables[name] = NcVar(name, dim_ids, vattrs, nc_type, vsize, begin)
    return NcHeader(version, numrecs, dims, attrs, variables)


def read_header(path: str) -> NcHeader:
    size = 1 << 16
    with files.open_file(path) as f:
        while True:
            f.seek(0)
            data = f.read(size)
            try:
                return parse_header(data)
            except EOFError:
                if len(data) < size:
                    raise NetCDFFormatError(f"truncated header: {path}")
                size *= 4


def _find(header: NcHeader, names) -> NcVar | None:
    for n in names:
        if n in header.variables:
            return header.variables[n]
    return None


def _read_var(f, header: NcHeader, var: NcVar) -> np.ndarray:
    dtype = np.dtype(NC_TYPES[var.nc_type])
    shape = header.shape(var)
    if header.is_record(var):
        per = int(np.prod(shape[1:], dtype=np.int64)) * dtype.itemsize
        rec = header.record_size()
        parts = []
        for r in range(shape[0]):
            f.seek(var.begin + r * rec)
            parts.append(np.frombuffer(f.read(per), dtype=dtype))
        flat = np.concatenate(parts) if parts else np.empty(0, dtype)
    else:
        n = int(np.prod(shape, dtype=np.int64))
        f.seek(var.begin)
        flat = np.frombuffer(f.read(n * dtype.itemsize), dtype=dtype)
    return flat.reshape(shape).astype(dtype.newbyteorder("="))


def time_to_micros(values: np.ndarray, units: str) -> np.ndarray:
    """CF ``<unit> since <date>`` values to microseconds since 1970-01-01 (no zone)."""
    m = re.match(r"\s*(\w+)\s+since\s+(.+?)\s*$", units or "")
    if not m or m.group(1).lower() not in _UNIT_MICROS:
        raise NetCDFFormatError(f"unsupported time units: {units!r}")
    scale = _UNIT_MICROS[m.group(1).lower()]
    ref_text = m.group(2).replace("T", " ").rstrip("Z").strip()
    ref = None
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            ref = datetime.strptime(ref_text, fmt)
            break
        except ValueError:
            continue
    if ref is None:
        raise NetCDFFormatError(f"unsupported time reference: {units!r}")
    ref_us = (ref - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    v = np.asarray(values)
    if np.issubdtype(v.dtype, np.integer):
        return v.astype(np.int64) * scale + ref_us
    return np.rint(v.astype(np.float64) * scale).astype(np.int64) + ref_us


def decode_values(raw: np.ndarray, attrs: dict) -> np.ndarray:
    """Packed or plain values to float32, with fill and missing values as NaN."""
    out = raw.astype(np.float64)
    bad = np.zeros(raw.shape, dtype=bool)
    for key in ("_FillValue", "missing_value"):
        if key in attrs:
            fills = attrs[key] if isinstance(attrs[key], list) else [attrs[key]]
            for fv in fills:
                bad |= raw == np.asarray(fv, dtype=raw.dtype)
    if "scale_factor" in attrs:
        out = out * float(attrs["scale_factor"])
    if "add_offset" in attrs:
        out = out + float(attrs["add_offset"])
    out[bad] = np.nan
    return out.astype(np.float32)


@dataclass
class Bounds:
    """Closed or open bounds on one column, gathered from pushed predicates."""

    lo: object = None
    lo_open: bool = False
    hi: object = None
    hi_open: bool = False
    values: tuple | None = None

    def allow(self, arr: np.ndarray) -> np.ndarray:
        ok = np.ones(arr.shape, dtype=bool)
        if self.lo is not None:
            ok &= arr > self.lo if self.lo_open else arr >= self.lo
        if self.hi is not None:
            ok &= arr < self.hi if self.hi_open else arr <= self.hi
        if self.values is not None:
            ok &= np.isin(arr, np.asarray(self.values))
        return ok


def _tighten(b: Bounds, f) -> None:
    v = f.value
    if isinstance(f, (GreaterThan, GreaterThanOrEqual)):
        open_ = isinstance(f, GreaterThan)
        if b.lo is None or v > b.lo or (v == b.lo and open_):
            b.lo, b.lo_open = v, open_
    elif isinstance(f, (LessThan, LessThanOrEqual)):
        open_ = isinstance(f, LessThan)
        if b.hi is None or v < b.hi or (v == b.hi and open_):
            b.hi, b.hi_open = v, open_
    elif isinstance(f, EqualTo):
        b.values = (v,) if b.values is None else tuple(x for x in b.values if x == v)
    elif isinstance(f, In):
        vals = tuple(f.value)
        b.values = vals if b.values is None else tuple(x for x in b.values if x in vals)


def _micros(value) -> int:
    return (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)


@dataclass
class FilePart(InputPartition):
    """The given one of ``parts`` equal shares of a file's time steps."""

    path: str
    part: int
    parts: int


def _index_range(mask: np.ndarray) -> tuple[int, int]:
    idx = np.flatnonzero(mask)
    return (int(idx[0]), int(idx[-1]) + 1) if idx.size else (0, 0)


def read_block(f, begin: int, row_bytes: int, rows: tuple[int, int], span: tuple[int, int], merge_bytes: int) -> bytes:
    """Bytes ``span`` of each of the given rows of an array that begins at ``begin``.

    Rows are read one by one, unless the bytes between two of them are at most
    ``merge_bytes``: then one read fetches them all.
    """
    first, last = begin + rows[0] * row_bytes + span[0], begin + (rows[1] - 1) * row_bytes + span[1]
    width = span[1] - span[0]
    if row_bytes - width <= merge_bytes:
        f.seek(first)
        data = f.read(last - first)
        return b"".join(data[i * row_bytes : i * row_bytes + width] for i in range(rows[1] - rows[0]))
    parts = []
    for row in range(rows[0], rows[1]):
        f.seek(begin + row * row_bytes + span[0])
        parts.append(f.read(width))
    return b"".join(parts)


class NetCDFReader(DataSourceReader):
    def __init__(self, paths: list[str], part_bytes: int, variable: str | None, merge_bytes: int | None = None):
        self.paths = paths
        self.part_bytes = max(1, part_bytes)
        self.variable = variable
        self.merge_bytes = merge_bytes
        self.bounds = {"lat": Bounds(), "lon": Bounds(), "time0": Bounds()}
        self.variables: tuple | None = None

    def partitions(self):
        """Parts of every file, by its size alone. Headers are left to the tasks."""
        shares = [(path, -(-size // self.part_bytes) or 1) for path, size in files.sizes(self.paths)]
        return [FilePart(path, part, parts) for path, parts in shares for part in range(parts)]

    def _data_var(self, header: NcHeader) -> NcVar:
        coords = set(TIME_NAMES + LAT_NAMES + LON_NAMES)
        if self.variable:
            return header.variables[self.variable]
        cands = [v for v in header.variables.values() if v.name not in coords and len(v.dims) == 3]
        if len(cands) != 1:
            raise NetCDFFormatError(f"expected one gridded variable, found {[v.name for v in cands]}")
        return cands[0]

    def read(self, partition: FilePart):
        import pyarrow as pa

        header = read_header(partition.path)
        var = self._data_var(header)
        if self.variables is not None and var.name not in self.variables:
            return
        dim_names = [header.dims[d][0] for d in var.dims]
        if dim_names[0] not in TIME_NAMES:
            raise NetCDFFormatError(f"{partition.path}: time must be the first dimension of {var.name}")
        lat_first = dim_names[1] in LAT_NAMES
        dtype = np.dtype(NC_TYPES[var.nc_type])
        steps, n1, n2 = header.shape(var)
        merge_bytes = self.merge_bytes
        if merge_bytes is None:
            merge_bytes = files.request_bytes(partition.path)
        with files.open_file(partition.path) as f:
            tvar = _find(header, TIME_NAMES)
            times = time_to_micros(_read_var(f, header, tvar), tvar.attrs.get("units", ""))
            begin, end = (steps * part // partition.parts for part in (partition.part, partition.part + 1))
            wanted = begin + np.flatnonzero(self.bounds["time0"].allow(times[begin:end]))
            lat = _read_var(f, header, _find(header, LAT_NAMES))
            lon = _read_var(f, header, _find(header, LON_NAMES))
            lat_range = _index_range(self.bounds["lat"].allow(lat))
            lon_range = _index_range(self.bounds["lon"].allow(lon))
            lat, lon = lat[slice(*lat_range)], lon[slice(*lon_range)]
            if not lat.size or not lon.size:
                return
            rows, columns = (lat_range, lon_range) if lat_first else (lon_range, lat_range)
            span = (columns[0] * dtype.itemsize, columns[1] * dtype.itemsize)
            row_bytes = n2 * dtype.itemsize
            record = header.record_size() if header.is_record(var) else n1 * row_bytes
            n = lat.size * lon.size
            names = pa.repeat(var.name, n)
            lat_grid = pa.array(np.repeat(lat, lon.size).astype(np.float64))
            lon_grid = pa.array(np.tile(lon, lat.size).astype(np.float64))
            for t in wanted:
                data = read_block(f, var.begin + int(t) * record, row_bytes, rows, span, merge_bytes)
                block = np.frombuffer(data, dtype=dtype).reshape(rows[1] - rows[0], columns[1] - columns[0])
                if not lat_first:
                    block = block.T
                values = decode_values(block.astype(dtype.newbyteorder("=")), var.attrs)
                when = pa.array(np.full(n, times[t], dtype="datetime64[us]"), pa.timestamp("us"))
                yield pa.RecordBatch.from_arrays(
                    [names, when, lat_grid, lon_grid, pa.array(values.reshape(-1), pa.float32())],
                    names=["variable", "time0", "lat", "lon", "value"],
                )


class PushdownNetCDFReader(NetCDFReader):
    """The reader with predicate pushdown (needs ``spark.sql.python.filterPushdown.enabled``)."""

    def pushFilters(self, filters):
        for given in filters:
            f = given
            col = f.attribute[0] if len(f.attribute) == 1 else None
            if col in self.bounds and isinstance(
                f, (GreaterThan, GreaterThanOrEqual, LessThan, LessThanOrEqual, EqualTo, In)
            ):
                if col == "time0":
                    if isinstance(f, In):
                        f = In(f.attribute, tuple(_micros(v) for v in f.value))
                    else:
                        f = type(f)(f.attribute, _micros(f.value))
                _tighten(self.bounds[col], f)
            elif col == "variable" and isinstance(f, (EqualTo, In)):
                vals = (f.value,) if isinstance(f, EqualTo) else tuple(f.value)
                self.variables = vals if self.variables is None else tuple(
                    v for v in self.variables if v in vals
                )
            # Pruning is by whole index ranges; Spark re-applies every filter.
            yield given


class NetCDFDataSource(DataSource):
    """``spark.read.format("netcdf")``: options ``paths`` (files, one to a line) or a root
    path to search for ``*.nc``; ``part_bytes`` of a file for each task (default 64 MB);
    ``variable``; ``pushdown`` (default true); ``merge_bytes``, the bytes that are read
    and thrown away rather than asking for the next row of cells on its own (default 0 on
    disk and 256 KB in object storage, where a request costs more)."""

    @classmethod
    def name(cls):
        return "netcdf"

    def schema(self):
        return SCHEMA

    def reader(self, schema: StructType):
        paths = [p for p in self.options.get("paths", "").split("\n") if p]
        if not paths and self.options.get("path"):
            paths = files.find(self.options["path"], ".nc")
        reader = (
            PushdownNetCDFReader
            if self.options.get("pushdown", "true").lower() == "true"
            else NetCDFReader
        )
        return reader(
            sorted(paths),
            int(self.options.get("part_bytes", str(PART_BYTES))),
            self.options.get("variable"),
            int(self.options["merge_bytes"]) if "merge_bytes" in self.options else None,
        )


def scan(spark, root_or_paths, part_bytes: int = PART_BYTES, pushdown: bool = True):
    """Read NetCDF classic files as ``variable, time0, lat, lon, value`` rows."""
    spark.dataSource.register(NetCDFDataSource)
    if pushdown:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = (
        spark.read.format("netcdf").option("part_bytes", str(part_bytes)).option("pushdown", str(pushdown).lower())
    )
    if isinstance(root_or_paths, str):
        return reader.load(root_or_paths)
    return reader.option("paths", "\n".join(root_or_paths)).load()


def _ship_by_value() -> None:
    """Pickle this module's reader by value, so executors need no installed copy."""
    import sys

    from pyspark import cloudpickle

    for module in (__name__, files.__name__):
        cloudpickle.register_pickle_by_value(sys.modules[module])


_ship_by_value()
