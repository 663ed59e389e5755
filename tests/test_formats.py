"""Property-based and unit tests for the WKB, GeoJSON and polygon ring helpers."""

import io
import json
from collections import Counter
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blockreach.formats.geojson import iter_feature_texts
from blockreach.formats.rings import polygons_from_segments
from blockreach.formats.shapefile import assemble_shape
from blockreach.formats.wkb import Shape, encode_wkb, read_wkb
from tests.builders import multipolygon, polygon, square
from tests.plain import build_adjacency, bfs_distances, is_inside

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)

_COORDINATES = st.floats(allow_nan=False, allow_infinity=False)
_POLYGONS = st.lists(
    st.lists(st.tuples(_COORDINATES, _COORDINATES), max_size=5), max_size=3
).map(lambda r: polygon(*r))
_JSON = st.recursive(
    st.none() | st.booleans() | st.integers() | _COORDINATES | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text() | st.just("features"), inner, max_size=3),
)


@hypothesis_settings
@given(
    _POLYGONS | st.lists(_POLYGONS, max_size=3).map(lambda parts: multipolygon(*parts)),
    st.data(),
)
def test_wkb_round_trips_and_rejects_truncated_or_padded_input(wkb, data):
    parsed = read_wkb(
        pa.array(
            [None, wkb[: data.draw(st.integers(0, len(wkb) - 1))], wkb, wkb + b"\0"]
        )
    )
    assert parsed.kinds.tolist() == [0, 0, wkb[1], 0]
    rings = iter(np.split(parsed.points, np.cumsum(parsed.path_sizes)))
    assert (
        encode_wkb(
            Shape(
                wkb[1] == 6, [list(islice(rings, size)) for size in parsed.part_sizes]
            )
        )
        == wkb
    )


@hypothesis_settings
@given(st.lists(st.binary(max_size=60), max_size=4), st.integers(0, 8), st.booleans())
def test_malformed_wkb_does_not_affect_other_values_in_batch(
    payloads, kind, polygons_only
):
    values = [
        *payloads,
        *(bytes([1, kind, 0, 0, 0]) + body for body in payloads),
        polygon(square(1, 2, 3), order=">"),
    ]
    assert read_wkb(pa.array(values), polygons_only).boxes()[-1].tolist() == [
        1,
        2,
        4,
        5,
    ]


@hypothesis_settings
@given(
    st.lists(_JSON, max_size=4),
    _JSON,
    st.sampled_from([None, 2]),
    st.integers(1, 50),
    st.data(),
)
def test_features_are_parsed_across_chunk_boundaries(
    features, other, indent, read_chars, data
):
    text = json.dumps(
        {"before": other, "features": features, "after": other}, indent=indent
    )
    assert [
        json.loads(feature_text)
        for feature_text in iter_feature_texts(io.StringIO(text), read_chars)
    ] == features
    with pytest.raises(ValueError):
        list(
            iter_feature_texts(
                io.StringIO(text[: data.draw(st.integers(0, len(text) - 1))]),
                read_chars,
            )
        )


@pytest.mark.parametrize(
    "text",
    [
        '{"features":[1,]}',
        '{"features":[NaN]}',
        '{"features":[],}',
        '{1:2,"features":[]}',
    ],
)
def test_rejects_non_standard_json(text):
    with pytest.raises(ValueError):
        list(iter_feature_texts(io.StringIO(text)))


@hypothesis_settings
@given(st.lists(st.booleans(), min_size=49, max_size=49).filter(any))
def test_polygons_from_segments_cover_exactly_the_filled_cells(filled):
    grid = [divmod(index, 7) for index in range(49)]
    cells = {cell for cell, is_filled in zip(grid, filled) if is_filled}
    segment_counts = Counter(
        tuple(sorted(segment)) for cell in cells for segment in pairwise(square(*cell))
    )
    outline = sorted(segment for segment, count in segment_counts.items() if count == 1)

    assembled = polygons_from_segments(np.array(outline, float).reshape(-1, 4))
    polygons = [[list(map(tuple, ring)) for ring in part] for part in assembled]
    rings = sum(polygons, [])
    assert (
        sorted(tuple(sorted(segment)) for ring in rings for segment in pairwise(ring))
        == outline
    )
    assert all(len(set(ring)) == len(ring) - 1 for ring in rings)

    def get_cells(outer: list, *holes: list) -> frozenset:
        centers = {(x, y): (x + 0.5, y + 0.5) for x, y in grid}
        return frozenset(
            cell
            for cell, xy in centers.items()
            if is_inside(xy, outer) and not any(is_inside(xy, h) for h in holes)
        )

    neighbors = build_adjacency(
        ((x, y), other) for x, y in cells for other in ((x + 1, y), (x, y + 1))
    )
    assert {get_cells(*p) for p in polygons} == {
        frozenset(bfs_distances(cell, neighbors, cells)) for cell in cells
    }


def test_hole_is_assigned_to_smallest_enclosing_ring_even_when_touching():
    shell = square(0, 0, 9)
    hole = square(1, 1, 7)[::-1]
    nested_shell = square(2, 2, 5)
    nested_hole = [(2, 4), (4, 3), (4, 5), (2, 4)]
    shape, outer_rings = assemble_shape(
        [np.array(ring, float) for ring in (nested_hole, shell, nested_shell, hole)]
    )
    assert (encode_wkb(shape), outer_rings) == (
        multipolygon(polygon(shell, hole), polygon(nested_shell, nested_hole)),
        2,
    )
