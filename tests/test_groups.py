import numpy as np
import pyarrow as pa

from sidewise.operators.in_task import groups


def test_group_spanning_many_batches_is_not_rescanned_per_batch(spark, monkeypatch):
    scan_sizes = []
    group_starts = groups._group_starts
    df = spark.range(0)
    monkeypatch.setattr(
        groups,
        "_group_starts",
        lambda batch, keys: scan_sizes.append(len(batch)) or group_starts(batch, keys),
    )
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, func, schema: func)
    map_batches = groups.map_colocated_groups(
        df, ["id"], lambda group: {"rows": np.array([len(group)])}, "rows long"
    )

    table = pa.table({"id": [1] * 5 + [2] * 1_000 + [3] * 995})
    result = pa.Table.from_batches(map_batches(iter(table.to_batches(10))))
    assert result.to_pydict() == {"id": [1, 2, 3], "rows": [5, 1_000, 995]}
    assert sum(scan_sizes) < 2 * len(table)
