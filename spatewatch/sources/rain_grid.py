"""Decode a NetCDF file as a (time, latitude, longitude) rainfall grid. Runs on the executors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np

from spatewatch.sources.netcdf import DamagedFile, Variable, is_classic, read_variables

# Variable names used by different data products, in order of precedence.
TIME_NAMES = ("TIME", "time")
LAT_NAMES = ("LATITUDE", "lat")
LON_NAMES = ("LONGITUDE", "lon")
RAIN_NAMES = ("RAINFALL", "rf")

SECONDS_PER_UNIT = {"day": 86_400, "hour": 3_600, "minute": 60, "second": 1}
TIME_UNITS_PATTERN = re.compile(
    r"\s*(day|hour|minute|second)s? since (\d{1,4})-(\d\d?)-(\d\d?)"
    r"(?:[ T](\d\d?):(\d\d?)(?::(\d\d?)(?:\.0*)?)?)?\s*(?:Z|UTC)?\s*"
)

CELLS_PER_BLOCK = 250_000


class RejectedFileError(Exception):
    """Raised when a file cannot be decoded; ``status`` is the value reported in the catalog."""

    def __init__(self, status: str, reason: str) -> None:
        super().__init__(reason)
        self.status = status


@dataclass(frozen=True)
class RainGrid:
    """A file's decoded axes and packed rainfall values, in (time, lat, lon) order."""

    rain_name: str
    times: np.ndarray
    lats: np.ndarray
    lons: np.ndarray
    rain: Variable
    packed: np.ndarray

    @classmethod
    def open(cls, content: bytes) -> RainGrid:
        """Resolve the file's variable names and decode its axes, or raise RejectedFileError."""
        if not is_classic(content):
            raise RejectedFileError("not_classic", "not a classic NetCDF file")
        try:
            variables = read_variables(content)
            aliases = (TIME_NAMES, LAT_NAMES, LON_NAMES, RAIN_NAMES)
            names = [
                _find_variable_name(candidates, variables) for candidates in aliases
            ]
            time, lat, lon, rain = (variables[name] for name in names)
            axes = _decode_times(time), _decode_axis(lat), _decode_axis(lon)
            return cls(
                names[-1], *axes, rain, _transpose_to_axes(rain, (time, lat, lon))
            )
        except DamagedFile as error:
            raise RejectedFileError("damaged", str(error)) from error

    def cells(
        self, time_indices: np.ndarray, lat_indices: np.ndarray, lon_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield time, lat, lon and rainfall arrays at the given indices, in bounded-size blocks."""
        shape = len(time_indices), len(lat_indices), len(lon_indices)
        n_cells = int(np.prod(shape))
        for start in range(0, n_cells, CELLS_PER_BLOCK):
            flat_indices = np.arange(start, min(start + CELLS_PER_BLOCK, n_cells))
            time_pos, lat_pos, lon_pos = np.unravel_index(flat_indices, shape)
            t = time_indices[time_pos]
            y = lat_indices[lat_pos]
            x = lon_indices[lon_pos]
            yield self.times[t], self.lats[y], self.lons[x], self.rain.unpack(
                self.packed[t, y, x]
            )


def _find_variable_name(
    candidates: tuple[str, ...], variables: dict[str, Variable]
) -> str:
    for name in candidates:
        if name in variables:
            return name
    raise RejectedFileError(
        "missing_variable", f"no variable named {' or '.join(candidates)}"
    )


def _decode_axis(variable: Variable) -> np.ndarray:
    if variable.stored.ndim != 1 or variable.stored.dtype.kind == "S":
        raise DamagedFile("an axis is not a list of numbers")
    values = variable.unpack(variable.stored)
    if not np.isfinite(values).all():
        raise DamagedFile("an axis has missing values")
    return values


def _decode_times(variable: Variable) -> np.ndarray:
    units = variable.attributes.get("units")
    match = TIME_UNITS_PATTERN.fullmatch(units) if isinstance(units, str) else None
    if not match:
        raise DamagedFile(f"unknown time units {units!r}")
    try:
        origin = datetime(*(int(part or 0) for part in match.groups()[1:]))
    except ValueError as error:
        raise DamagedFile(f"impossible origin in time units {units!r}") from error
    unit = timedelta(seconds=SECONDS_PER_UNIT[match[1]])
    offsets = _decode_axis(variable)
    min_offset, max_offset = (
        (bound - origin) / unit for bound in (datetime.min, datetime.max)
    )
    if ((offsets < min_offset) | (offsets >= max_offset)).any():
        raise DamagedFile("time steps lie outside the calendar")
    offsets_us = np.rint(offsets * (unit / timedelta(microseconds=1)))
    return np.datetime64(origin, "us") + offsets_us.astype("timedelta64[us]")


def _transpose_to_axes(rain: Variable, axes: tuple[Variable, ...]) -> np.ndarray:
    """Transpose the rainfall array to the order of ``axes``; extra dimensions must have size 1."""
    axis_dims = [axis.dimensions[0] for axis in axes]
    extra_axes = tuple(
        i for i, dim in enumerate(rain.dimensions) if dim not in axis_dims
    )
    matched_dims = [dim for dim in rain.dimensions if dim in axis_dims]
    spans_axes = len(matched_dims) == len(set(matched_dims)) == len(axis_dims)
    if not spans_axes or any(rain.stored.shape[i] != 1 for i in extra_axes):
        raise DamagedFile("rainfall does not lie over time, latitude and longitude")
    if rain.stored.dtype.kind == "S":
        raise DamagedFile("rainfall is not numeric")
    return rain.stored.squeeze(extra_axes).transpose(
        [matched_dims.index(dim) for dim in axis_dims]
    )
