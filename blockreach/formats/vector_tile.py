"""Encoder for tiles with a single polygon layer, following the Mapbox Vector Tile specification 2.1.

Tile coordinates range from 0 to ``EXTENT`` with the y-axis pointing down.
"""

from collections.abc import Iterable, Sequence

EXTENT = 4096

_POLYGON = 3


def _encode_varints(*values: int) -> bytes:
    encoded = bytearray()
    for value in values:
        while value > 0x7F:
            encoded.append(value & 0x7F | 0x80)
            value >>= 7
        encoded.append(value)
    return bytes(encoded)


def _encode_field(field_number: int, value: int | bytes) -> bytes:
    """Encode a varint or length-delimited Protocol Buffers field."""
    if isinstance(value, int):
        return _encode_varints(field_number << 3, value)
    return _encode_varints(field_number << 3 | 2, len(value)) + value


def _encode_zigzag(value: int) -> int:
    return value << 1 ^ value >> 63


def encode_tile(
    layer_name: str, keys: Sequence[str], features: Iterable[dict]
) -> bytes:
    """Encode features as a vector tile.

    Each feature holds its geometry in ``commands`` and a string, integer or null attribute for each of ``keys``.
    """
    value_indices, encoded = {}, []
    for feature in features:
        tags = []
        for key_index, key in enumerate(keys):
            if feature[key] is not None:
                tags += [
                    key_index,
                    value_indices.setdefault(feature[key], len(value_indices)),
                ]
        encoded.append(
            _encode_field(
                2,
                _encode_field(2, _encode_varints(*tags))
                + _encode_field(3, _POLYGON)
                + _encode_field(4, feature["commands"]),
            )
        )
    encoded += [_encode_field(3, key.encode()) for key in keys]
    encoded += [
        _encode_field(
            4,
            (
                _encode_field(1, value.encode())
                if isinstance(value, str)
                else _encode_field(6, _encode_zigzag(value))
            ),
        )
        for value in value_indices
    ]
    return _encode_field(
        3,
        _encode_field(15, 2)
        + _encode_field(1, layer_name.encode())
        + b"".join(encoded)
        + _encode_field(5, EXTENT),
    )
