"""Test deduplication of grid cells in the areal mean stream, using synthetic data."""

import re
from datetime import datetime
from unittest.mock import Mock

from spatewatch.streaming import grid
from tests.support import make_df, get_physical_plan, collect_sorted_tuples

BOX_SCHEMA = (
    "region_id bigint, lat_min double, lat_max double, lon_min double, lon_max double"
)


def test_deduplicates_within_and_across_batches_in_one_shuffle(
    spark, tmp_path, monkeypatch, tight_limits
):
    materialize_spy = Mock(wraps=grid.materialize)
    noon = datetime(2024, 7, 1, 12)
    monkeypatch.setattr(grid, "materialize", materialize_spy)
    regions = make_df(spark, [(1, -1.0, 1.0, 0.0, 1.0)], BOX_SCHEMA)
    stream = grid.ArealMeanStream(spark, str(tmp_path), regions)
    batches = [
        [(0.0, 2.0), (0.0, 2.0), (0.5, None)],
        [(-0.0, 2.0), (0.5, None), (0.5, 4.0)],
    ]
    for batch_id, batch in enumerate(batches):
        cells = [(1, noon, lat, 0.5, value, noon) for lat, value in batch]
        stream.apply(make_df(spark, cells, "rain_cells"), batch_id)
    assert collect_sorted_tuples(stream.result()) == [(1, noon, 3, 2, 3.0, noon)]
    plan = get_physical_plan(materialize_spy.call_args.args[0])
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
