"""Classic NetCDF writer for tests, implemented independently of the reader."""

import struct
from typing import NamedTuple

import numpy as np

TYPE_CODES = {"int8": 1, "int16": 3, "int32": 4, "float32": 5, "float64": 6}


class Array(NamedTuple):
    dimensions: tuple[str, ...]
    values: np.ndarray
    attributes: dict


def netcdf_bytes(
    arrays: dict[str, Array], record_dim: str | None = None, version: int = 1
) -> bytes:
    """Serialize the arrays as a NetCDF file, with ``record_dim`` as the unlimited dimension."""
    dim_lengths = {
        d: n for a in arrays.values() for d, n in zip(a.dimensions, a.values.shape)
    }
    record_vars = [
        name for name, array in arrays.items() if array.dimensions[:1] == (record_dim,)
    ]
    fixed_data = {
        name: _encode_values(a.values)
        for name, a in arrays.items()
        if name not in record_vars
    }
    record_slabs = {
        name: _encode_values(
            np.zeros(arrays[name].values.shape[1:], arrays[name].values.dtype)
        )
        for name in record_vars
    }
    sizes = {name: len(raw) for name, raw in {**fixed_data, **record_slabs}.items()}

    def encode_header(data_offset: int) -> bytes:
        offsets = dict(zip(sizes, np.cumsum([data_offset, *sizes.values()]).tolist()))
        dimensions = [
            _text(d) + _pack_ints(0 if d == record_dim else n)
            for d, n in dim_lengths.items()
        ]
        variables = [
            _text(name)
            + _pack_ints(
                len(array.dimensions), *map(list(dim_lengths).index, array.dimensions)
            )
            + _encode_attributes(array.attributes)
            + _pack_ints(TYPE_CODES[array.values.dtype.name], sizes[name])
            + offsets[name].to_bytes(4 * version)
            for name, array in arrays.items()
        ]
        prefix = b"CDF" + bytes([version]) + _pack_ints(dim_lengths.get(record_dim, 0))
        return (
            prefix
            + _encode_list(10, dimensions)
            + _encode_attributes({"title": "test"})
            + _encode_list(11, variables)
        )

    record_indices = range(dim_lengths.get(record_dim, 0))
    records = [
        _encode_values(arrays[name].values[i : i + 1])
        for i in record_indices
        for name in record_vars
    ]
    return encode_header(len(encode_header(0))) + b"".join(
        [*fixed_data.values(), *records]
    )


def build_rain_grid(
    rainfall,
    times=(0, 1),
    lats=(12.0,),
    lons=(74.0, 75.0),
    units="days since 2024-01-01",
    names=("TIME", "LATITUDE", "LONGITUDE", "RAINFALL"),
    **attributes,
) -> dict[str, Array]:
    """Build the arrays for a rainfall file. A scalar ``rainfall`` is broadcast to the whole grid."""
    time_name, lat_name, lon_name, rain_name = names
    values = np.broadcast_to(rainfall, (len(times), len(lats), len(lons)))
    return {
        time_name: Array((time_name,), np.array(times, float), {"units": units}),
        lat_name: Array((lat_name,), np.array(lats), {}),
        lon_name: Array((lon_name,), np.array(lons), {}),
        rain_name: Array((time_name, lat_name, lon_name), values, attributes),
    }


def _pack_ints(*numbers: int) -> bytes:
    return struct.pack(f">{len(numbers)}i", *numbers)


def _pad(raw: bytes) -> bytes:
    return raw + bytes(-len(raw) % 4)


def _encode_values(values: np.ndarray) -> bytes:
    return _pad(values.astype(values.dtype.newbyteorder(">")).tobytes())


def _text(text: str) -> bytes:
    return _pack_ints(len(text)) + _pad(text.encode())


def _encode_list(tag: int, items: list[bytes]) -> bytes:
    return _pack_ints(tag if items else 0, len(items)) + b"".join(items)


def _encode_attributes(attributes: dict) -> bytes:
    def encode_attribute_value(value) -> bytes:
        if isinstance(value, str):
            return _pack_ints(2) + _text(value)
        values = np.atleast_1d(value)
        return _pack_ints(TYPE_CODES[values.dtype.name], values.size) + _encode_values(
            values
        )

    return _encode_list(
        12,
        [
            _text(name) + encode_attribute_value(value)
            for name, value in attributes.items()
        ],
    )
