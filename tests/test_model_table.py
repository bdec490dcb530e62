import numpy as np
from pyspark import TaskContext
from pyspark.sql import functions as F

from millrace.linalg.model_table import pack_blocks, init_model

N_ROWS, WIDTH = 5000, 20


def make_prefix_blocks(spark, n_blocks: int):
    """Create one block per partition, where block b references all model rows except the last b."""

    def pack(table):
        return {"rows": np.arange(N_ROWS - table["id"][0].as_py())}

    return pack_blocks(spark.range(n_blocks), F.col("id"), n_blocks, pack)


def make_row_index_model(spark):
    return init_model(
        spark, N_ROWS, WIDTH, lambda row_ids: row_ids[:, None] * np.ones(WIDTH)
    )


def test_update_collects_one_sum_per_row_regardless_of_block_count(spark, monkeypatch):
    blocks = make_prefix_blocks(spark, 13).filter("key < 12")
    collected = []
    original_to_arrow = type(blocks).toArrow

    def spy_to_arrow(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(blocks), "toArrow", spy_to_arrow)
    model = make_row_index_model(spark).updated(
        blocks, lambda _, values: (values, 1), lambda _, sums, n_blocks: sums + n_blocks
    )
    assert 1 <= sum(table.nbytes for table in collected) / (8 * N_ROWS * WIDTH) < 1.1
    expected = {
        row: [row * min(12, N_ROWS - row) + 12] * WIDTH for row in range(N_ROWS)
    }
    assert dict(model.to_frame().collect()) == expected


def test_blocks_are_preaggregated_per_task_without_precision_loss(spark):
    n_cores = spark.sparkContext.defaultParallelism
    n_blocks = max(40, 2 * n_cores)

    def compute_contribution(block, values):
        # In float32, adding 1 to either of the large deltas would be lost to rounding.
        delta = {0: 2.0**25, n_blocks - 1: -(2.0**25)}.get(
            N_ROWS - len(block["rows"]), 1
        )
        return (
            np.full_like(values, delta),
            np.eye(n_blocks)[TaskContext.get().partitionId()],
        )

    def update(values, sums, blocks_by_task):
        return np.tile(
            [sums[0, 0], blocks_by_task.sum(), np.count_nonzero(blocks_by_task)],
            (len(values), 1),
        )

    model = init_model(
        spark, N_ROWS, 3, lambda row_ids: np.zeros((len(row_ids), 3), np.float32)
    )
    model = model.updated(
        make_prefix_blocks(spark, n_blocks), compute_contribution, update
    )
    assert model.to_frame().first()["values"] == [
        n_blocks - 2,
        n_blocks,
        max(5, n_cores),
    ]
