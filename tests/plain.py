"""Simple, unoptimized Python reference readers, for testing queries that cannot be expressed in SQL."""

import csv
import io
import json
import math
import re
import struct
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import combinations, pairwise
from types import SimpleNamespace

import pyarrow.parquet as pq

from blockreach.model import TECHNOLOGIES
from blockreach.plans.shared_sql import WITH_OFFERS
from tests.compare import run_sql

TECHNOLOGY_BY_CODE = {technology.code: technology for technology in TECHNOLOGIES}


def table(data_dir: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def view(data_dir: str, name: str) -> list[SimpleNamespace]:
    """Return the rows of a shared SQL view, such as ``offers`` or ``coverage``."""
    return [
        SimpleNamespace(**row)
        for row in run_sql(data_dir, f"{WITH_OFFERS} SELECT * FROM {name}").to_pylist()
    ]


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def parse_polygons(wkb: bytes | None) -> list | None:
    """Parse WKB into polygons, each a list of rings of points. Return None for null or unreadable WKB."""
    stream = io.BytesIO(wkb or b"")

    def unpack(fmt: str) -> tuple:
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

    def read_geometry() -> list:
        byte_order = "<" if unpack("B")[0] else ">"
        geometry_type, count = unpack(f"{byte_order}II")
        if geometry_type == 6:
            return [read_geometry()[0] for _ in range(count)]
        if geometry_type != 3:
            raise struct.error("not polygonal")
        return [
            [
                [unpack(f"{byte_order}2d") for _ in range(*unpack(f"{byte_order}I"))]
                for _ in range(count)
            ]
        ]

    try:
        return read_geometry()
    except struct.error:
        return None


def parse_rings(wkb: bytes | None) -> list:
    return [ring for polygon in parse_polygons(wkb) or [] for ring in polygon]


def parse_segments(wkb: bytes | None) -> list[frozenset]:
    return [
        frozenset(ends)
        for ring in parse_rings(wkb)
        for ends in pairwise(ring)
        if ends[0] != ends[1]
    ]


def shared_segments(blocks: Iterable) -> dict[tuple[str, str], list[frozenset]]:
    """Return the boundary segments shared by each pair of census blocks."""
    geoids_by_segment = defaultdict(set)
    segments_by_pair = defaultdict(list)
    for block in blocks:
        for segment in parse_segments(block.geometry_wkb):
            geoids_by_segment[segment].add(block.geoid20)
    for segment, geoids in geoids_by_segment.items():
        for pair in combinations(sorted(geoids), 2):
            segments_by_pair[pair].append(segment)
    return segments_by_pair


def build_adjacency(edges: Iterable[tuple]) -> dict:
    neighbors = defaultdict(set)
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    return neighbors


def bfs_distances(start, neighbors: dict, allowed_nodes=None) -> dict:
    """Return hop counts from ``start`` using breadth-first search, optionally restricted to ``allowed_nodes``."""
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in neighbors[node]:
            if neighbor not in hops and (
                allowed_nodes is None or neighbor in allowed_nodes
            ):
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return hops


def ring_area(ring: list) -> float:
    """Return the signed area of a ring, negative if the ring is clockwise."""
    return (
        sum(
            (x0 - x1) * (y0 + y1 - 2 * ring[0][1])
            for (x0, y0), (x1, y1) in pairwise(ring)
        )
        / 2
    )


def is_inside(point: tuple, ring: list) -> bool:
    x, y = point
    crossing_edges = [(a, b) for a, b in pairwise(ring) if (a[1] > y) != (b[1] > y)]
    return (
        sum(
            x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)
            for (x0, y0), (x1, y1) in crossing_edges
        )
        % 2
        == 1
    )


def great_circle_km(point_a: tuple, point_b: tuple) -> float:
    """Return the haversine distance in km between two (latitude, longitude) points."""
    lat0, lon0, lat1, lon1 = map(math.radians, (*point_a, *point_b))
    haversine = (
        math.sin((lat1 - lat0) / 2) ** 2
        + math.cos(lat0) * math.cos(lat1) * math.sin((lon1 - lon0) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def parse_features(text: str) -> list | None:
    """Return the features of a GeoJSON FeatureCollection, or None if it is malformed."""
    try:
        features = json.loads(text)["features"]
    except (ValueError, KeyError, TypeError):
        return None
    return features if isinstance(features, list) else None


def geojson_rings(geometry: dict | None) -> list:
    if geometry is None:
        return []
    return (
        geometry["coordinates"]
        if geometry["type"] == "Polygon"
        else sum(geometry["coordinates"], [])
    )


def _parse_offer(row: dict) -> SimpleNamespace | None:
    text_values = [
        row[name]
        for name in ("block_geoid", "location_id", "provider_id", "brand_name")
    ]
    int_columns = (
        "technology",
        "max_advertised_download_speed",
        "max_advertised_upload_speed",
        "low_latency",
    )
    if not all(text_values) or not all(
        re.fullmatch("-?[0-9]+", row[name]) for name in int_columns
    ):
        return None
    int_values = technology, download, upload, low_latency = [
        int(row[name]) for name in int_columns
    ]
    category = row["business_residential_code"]
    if (
        technology not in TECHNOLOGY_BY_CODE
        or category not in list("RBX")
        or not all(-(2**63) <= n < 2**63 for n in int_values)
    ):
        return None
    score = sum(
        bool(low_latency) and download >= down and upload >= up
        for down, up in [(25, 3), (100, 20)]
    )
    return SimpleNamespace(
        block=text_values[0].rjust(15, "0"),
        location=text_values[1],
        provider=text_values[2],
        brand=text_values[3],
        technology=TECHNOLOGY_BY_CODE[technology],
        tier=(category, download, upload, bool(low_latency)),
        level=score * TECHNOLOGY_BY_CODE[technology].eligible,
    )


def _parse_shape_records(shp: bytes, dbf: bytes) -> list[SimpleNamespace]:
    num_records, header_bytes, record_bytes = struct.unpack_from("<IHH", dbf, 4)
    fields = [
        (dbf[i : i + 11].strip(b"\0").decode().lower(), dbf[i + 16])
        for i in range(32, header_bytes - 1, 32)
    ]
    records, offset = [], 100
    for index in range(num_records):
        row = io.BytesIO(dbf[header_bytes + index * record_bytes + 1 :])
        values = defaultdict(
            lambda: None,
            {name: row.read(width).decode().strip() or None for name, width in fields},
        )
        rings = []
        if struct.unpack_from("<i", shp, offset + 8)[0]:
            num_parts, num_points = struct.unpack_from("<2i", shp, offset + 44)
            points = [
                struct.unpack_from("<2d", shp, offset + 52 + 4 * num_parts + 16 * n)
                for n in range(num_points)
            ]
            rings = [
                points[a:b]
                for a, b in pairwise(
                    [
                        *struct.unpack_from(f"<{num_parts}i", shp, offset + 52),
                        num_points,
                    ]
                )
            ]
        int_values = {
            name: values[name] and int(values[name])
            for name in ("aland20", "housing20", "pop20")
        }
        records.append(
            SimpleNamespace(
                geoid=values["geoid20"], ur20=values["ur20"], rings=rings, **int_values
            )
        )
        offset += 8 + 2 * struct.unpack_from(">i", shp, offset + 4)[0]
    return records


class Lake:
    """Reference reader for the raw files in ``lake_files``. A *folder* is a (base folder, state abbreviation) pair."""

    def __init__(self, data_dir: str):
        self.files = {
            row.file_path: row.file_bytes for row in table(data_dir, "lake_files")
        }
        self.states = {
            f"{s.state_fips}_{s.state_abbr}_{s.state_name}": s
            for s in table(data_dir, "state_codes")
        }
        tokens = "|".join(technology.file_token for technology in TECHNOLOGIES)
        self.availability = self._by_folder(
            rf"USA_FCC-bdc/[^/]+/bdc_\d\d_({tokens})_fixed_broadband\.(csv|zip)"
        )
        self.block_files = self._by_folder(
            r"USA_Census/[^/]+/tl_\d\d_tabblock20\.(shp|zip)"
        )
        pattern = r"([^/]+)/USA_FCC-bdc/resources/bdc_us_provider_list_[A-Z]\d\d_([^/]*)\.(csv|zip)"
        self.lists = group_by(
            filter(None, (re.fullmatch(pattern, p) for p in sorted(self.files))),
            lambda m: m[1],
        )

    def state_of(self, path: str) -> SimpleNamespace | None:
        return self.states.get(path.split("/")[2])

    def _by_folder(self, pattern: str) -> dict:
        paths = [
            path
            for path in sorted(self.files)
            if re.fullmatch(f"[^/]+/{pattern}", path) and self.state_of(path)
        ]
        return dict(
            group_by(
                paths, lambda path: (path.split("/")[0], self.state_of(path).state_abbr)
            )
        )

    def csv_rows(self, path: str) -> tuple[str, list[str], list[list[str]]]:
        """Return the read status, header and data rows of a plain or zipped CSV file."""
        data = self.files[path]
        if path.endswith(".zip"):
            try:
                archive = zipfile.ZipFile(io.BytesIO(data))
                members = [name for name in archive.namelist() if name.endswith(".csv")]
                if len(members) != 1:
                    return "several_csv" if members else "no_csv", [], []
                data = archive.read(members[0])
            except (zipfile.BadZipFile, zlib.error):
                return "unreadable", [], []
        rows = [
            next(csv.reader([line]))
            for line in re.split("\r?\n", data.decode("utf-8-sig"))
            if line
        ]
        return "ok", rows[0] if rows else [], rows[1:]

    def offers(self, *paths: str) -> list[SimpleNamespace]:
        rows = [
            dict(zip(head, row))
            for _, head, body in map(self.csv_rows, paths)
            for row in body
            if len(row) == 12
        ]
        return list(filter(None, map(_parse_offer, rows)))

    def owners(self, path: str) -> dict[str, str]:
        _, header, body = self.csv_rows(path)
        rows = [dict(zip(header, row)) for row in body]
        return {
            row["provider_id"]: row["holding_company"] or "Unknown"
            for row in rows
            if row["provider_id"]
        }

    def usable_folders(self) -> list[tuple[str, str]]:
        """Return the folders with availability files, no invalid archives and a provider list in their base folder."""
        return [
            folder
            for folder, paths in self.availability.items()
            if self.lists.get(folder[0])
            and all(self.csv_rows(path)[0] == "ok" for path in paths)
        ]

    def blocks(self, folder: tuple[str, str]) -> list[SimpleNamespace]:
        """Return the records of a folder's block shapefile, or an empty list if it is missing or corrupt."""
        try:
            path = min(self.block_files[folder], key=lambda name: name.endswith(".zip"))
            if path.endswith(".shp"):
                return _parse_shape_records(
                    self.files[path], self.files[path[:-3] + "dbf"]
                )
            archive = zipfile.ZipFile(io.BytesIO(self.files[path]))
            members = {name[-3:]: archive.read(name) for name in archive.namelist()}
            return _parse_shape_records(members["shp"], members["dbf"])
        except (KeyError, struct.error, zipfile.BadZipFile):
            return []
