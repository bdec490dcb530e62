"""Alternating least squares (ALS) matrix factorization and top-k recommendations.

Ratings are partitioned by user. Each block solves for its own users' factors and sums their
contributions to each product's normal equations. A product rated by every user therefore costs one
small matrix per block, whereas MLlib gathers all its ratings in one task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.draws import Draws
from millrace.functions.numeric import dot
from millrace.learning.ratings import PAIR_KEY
from millrace.linalg.batches import as_lists
from millrace.linalg.model_table import SHARD_VALUES, Block, pack_blocks, init_model
from millrace.linalg.top_products import top_dot_products
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import with_global_row_number
from millrace.operators.partitioning import repartition_small_scan, choose_task_count
from millrace.options import require_choice, require_positive
from millrace.session import create_small_dataframe

# The maximum number of ratings per block is this value divided by the square of the rank.
BLOCK_VALUES = 100_000_000

_MIN_BLOCK_RATINGS = 20_000
# Chunk sizes within a task: ratings summed at a time, and total entries of the user normal matrices solved at a time.
_CHUNK_RATINGS = 20_000
_CHUNK_VALUES = 200_000


class Factors(NamedTuple):
    """Latent factors, as DataFrames of ``(user_id, factors)`` and ``(product_id, factors)``."""

    users: DataFrame
    products: DataFrame
    rank: int

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the factor dot product as ``prediction``, dropping pairs with an unknown user or product."""
        joined = lookup_join(
            pairs, self.users.withColumnRenamed("factors", "tastes"), ["user_id"]
        )
        joined = lookup_join(joined, self.products, ["product_id"])
        return joined.select(
            *pairs.columns, dot("tastes", "factors", self.rank).alias("prediction")
        )

    def recommend(self, per: str = "user_id", k: int = 10) -> DataFrame:
        """Return the top ``k`` products per user, or the top ``k`` users per product with ``per='product_id'``."""
        require_choice("side", per, PAIR_KEY)
        factor_dfs = (self.users, self.products)
        queries, candidates = factor_dfs if per == "user_id" else reversed(factor_dfs)
        top_k = top_dot_products(
            repartition_small_scan(queries).toDF("id", "vector"),
            candidates.toDF("id", "vector"),
            k,
        )
        return top_k.toDF(per, "place", candidates.columns[0], "score")


def _dictionary_encode(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each entry's index into them, avoiding a sorted copy of the column."""
    distinct = np.sort(column.unique())
    return distinct, np.concatenate(
        [np.searchsorted(distinct, chunk).astype(np.int32) for chunk in column.chunks]
    )


def _pack_block(ratings: pa.Table) -> Block:
    (user_ids, user_indices), (rows, product_indices) = (
        _dictionary_encode(ratings[name]) for name in ("user_id", "row")
    )
    order = np.lexsort((product_indices, user_indices))
    indices = {"users": user_indices[order], "products": product_indices[order]}
    return {
        "rows": rows,
        "ids": user_ids,
        "ratings": np.concatenate(ratings["rating"].chunks)[order],
        **indices,
    }


def rating_blocks(
    train: DataFrame, value: str, products: DataFrame, n_blocks: int
) -> DataFrame:
    """Hash-partition the ratings into blocks by user. ``products`` maps each product to its model ``row``."""
    ratings = lookup_join(train, products.select("product_id", "row"), ["product_id"])
    ratings = ratings.select(
        F.col("user_id").cast("long"),
        "row",
        F.col(value).cast("double").alias("rating"),
    )
    return pack_blocks(
        ratings, F.pmod(F.xxhash64("user_id"), F.lit(n_blocks)), n_blocks, _pack_block
    )


@dataclass(frozen=True)
class _LeastSquares:
    """ALS solver. Each equation row packs a normal matrix's upper triangle, right-hand side and rating count."""

    rank: int
    strength: float
    implicit: bool

    @property
    def width(self) -> int:
        return self.rank * (self.rank + 3) // 2 + 1

    def gram(self, factors: np.ndarray) -> np.ndarray:
        """Return the Gram matrix added to every normal matrix of the opposite side (zero for explicit feedback)."""
        return factors.T @ factors * self.implicit

    def _terms(
        self, fixed_factors: np.ndarray, ratings: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the per-rating contributions to each column of the packed normal equations."""
        mask = (ratings > 0).astype(float) if self.implicit else np.ones(len(ratings))
        weighted = fixed_factors * (ratings * mask) if self.implicit else fixed_factors
        targets = (1 + ratings) * mask if self.implicit else ratings
        yield from (
            weighted[i] * fixed_factors[j] for i, j in zip(*np.triu_indices(self.rank))
        )
        yield from (factor * targets for factor in fixed_factors)
        yield mask

    def _equations(
        self,
        target_indices: np.ndarray,
        fixed_indices: np.ndarray,
        fixed_factors: np.ndarray,
        ratings: np.ndarray,
    ) -> np.ndarray:
        """Build one equation row per target. ``fixed_indices`` maps each rating to its row in ``fixed_factors``."""
        sums = np.zeros((self.width, target_indices.max() + 1))
        for start in range(0, len(ratings), _CHUNK_RATINGS):
            chunk = slice(start, start + _CHUNK_RATINGS)
            indices = target_indices[chunk].astype(np.intp)
            for total, term in zip(
                sums,
                self._terms(
                    fixed_factors[fixed_indices[chunk]].T.copy(), ratings[chunk]
                ),
            ):
                # Unpickled arrays carry their own copy of the dtype, which makes np.add.at many times slower.
                np.add.at(total, indices, term.view(np.float64))
        return sums.T

    def solve(self, equations: np.ndarray, gram: np.ndarray) -> np.ndarray:
        i, j = np.triu_indices(self.rank)
        matrices = np.empty((len(equations), self.rank, self.rank))
        matrices[:, i, j] = matrices[:, j, i] = equations[:, : len(i)]
        matrices += gram + np.eye(self.rank) * self.strength * np.maximum(
            equations[:, -1, None, None], 1
        )
        return np.linalg.solve(matrices, equations[:, len(i) : -1, None])[:, :, 0]

    def _users(
        self, gram: np.ndarray, block: Block, product_factors: np.ndarray
    ) -> np.ndarray:
        user_factors = np.empty((len(block["ids"]), self.rank))
        chunk_starts = range(
            0, len(user_factors), max(_CHUNK_VALUES // self.rank**2, 1)
        )
        offsets = np.searchsorted(
            block["users"], np.array([*chunk_starts, len(user_factors)], np.int32)
        )
        for first_user, (start, end) in zip(chunk_starts, pairwise(offsets)):
            users, products, ratings = (
                block[name][start:end] for name in ("users", "products", "ratings")
            )
            user_factors[first_user : users[-1] + 1] = self.solve(
                self._equations(users - first_user, products, product_factors, ratings),
                gram,
            )
        return user_factors

    def product_equations(
        self, gram: np.ndarray, block: Block, product_factors: np.ndarray
    ) -> tuple:
        user_factors = self._users(gram, block, product_factors)
        return self._equations(
            block["products"], block["users"], user_factors, block["ratings"]
        ), self.gram(user_factors)

    def user_factors(
        self, gram: np.ndarray, block: Block, product_factors: np.ndarray
    ) -> list[pa.RecordBatch]:
        return [
            pa.record_batch(
                {
                    "user_id": block["ids"],
                    "factors": as_lists(self._users(gram, block, product_factors)),
                }
            )
        ]


def factorize(
    train: DataFrame,
    value: str,
    implicit: bool = False,
    rank: int = 10,
    iterations: int = 10,
    strength: float = 0.1,
    seed: int = 17,
    block_values: int = BLOCK_VALUES,
    shard_values: int = SHARD_VALUES,
) -> Factors:
    """Fit latent factors for every user and product in ``train``, which has one row per user-product pair.

    With ``implicit`` feedback, a pair with a positive value has target 1 and confidence 1 plus that
    value; every other pair has target 0 and confidence 1. The L2 penalty on a factor vector is
    ``strength`` times its number of ratings, counting only positive values for implicit feedback.
    """
    require_positive(rank=rank, iterations=iterations, strength=strength)
    spark = train.sparkSession
    products = with_global_row_number(
        train.groupBy("product_id").count(), [F.desc("count"), "product_id"], "row"
    )
    n_products, n_ratings = products.agg(F.count("*"), F.sum("count")).first()
    if not n_products:
        return Factors(
            *(
                create_small_dataframe(
                    spark, [], f"{id_column} bigint, factors array<double>"
                )
                for id_column in PAIR_KEY
            ),
            rank,
        )

    n_blocks = choose_task_count(
        spark, n_ratings, _MIN_BLOCK_RATINGS, block_values // rank**2
    )
    blocks = rating_blocks(train, value, products, n_blocks)
    solver = _LeastSquares(rank, strength, implicit)
    init_factors = partial(Draws(seed).table, "factors", width=rank)
    model = init_model(spark, n_products, solver.width, init_factors, shard_values)
    for _ in range(iterations):
        build_equations = partial(solver.product_equations, model.total(solver.gram))
        model = model.updated(
            blocks, build_equations, lambda _, sums, gram: solver.solve(sums, gram)
        )

    solve_user_factors = partial(solver.user_factors, model.total(solver.gram))
    return Factors(
        model.map_blocks(
            blocks, solve_user_factors, "user_id bigint, factors array<double>"
        ),
        products.join(model.to_frame(), "row").selectExpr(
            "bigint(product_id) AS product_id", "values AS factors"
        ),
        rank,
    )
