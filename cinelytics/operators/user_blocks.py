"""Sums back and forth between users and movies, for estimates that need many rounds.

A round takes a value of every movie to its raters and brings sums over the
raters back to every movie. As joins, this moves every rating twice. Here all
ratings of some users are packed into one row of arrays, a block. What a round
works out for users stays inside their block; only movies' values and sums
travel as rows, one for each movie of a block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.ordering import reliable_checkpoint

# Some 20 MB as arrays. All ratings of a user are in one block, so it can exceed this by those.
PAIRS_PER_BLOCK = 1_000_000


class Block:
    """The ratings of some users: for each, the place of its user and movie, and its columns as arrays."""

    def __init__(self, row: pa.Table, columns: list[str]):
        self.users = row["users"].combine_chunks().flatten()
        self.movies = row["movies"].combine_chunks().flatten()
        self.user = np.frombuffer(row["user"][0].as_buffer(), "int32")
        self.movie = np.frombuffer(row["movie"][0].as_buffer(), "int32")
        self.columns = {c: np.frombuffer(row[c][0].as_buffer(), "float64") for c in columns}

    def by_user(self, x: np.ndarray | None = None) -> np.ndarray:
        """Sum of ``x``, or number of ratings, for each user."""
        return np.bincount(self.user, x, len(self.users))

    def by_movie(self, x: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(self.movie, x, len(self.movies))


class UserBlocks:
    """``pairs`` (user_id, movie_id and numeric ``columns``) in about as many blocks as ``rows`` of them need.

    Pairs without a user or movie are left out.
    """

    def __init__(self, pairs: DataFrame, columns: list[str], rows: int, pairs_per_block: int = PAIRS_PER_BLOCK):
        self.columns = columns
        block = F.pmod(F.xxhash64("user_id"), F.lit(rows // pairs_per_block + 1))
        known = pairs.where("user_id is not null and movie_id is not null").select(
            block.alias("block"), "user_id", "movie_id", *[F.col(c).cast("double").alias(c) for c in columns])

        def pack(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
            table = table.sort_by("user_id").combine_chunks()
            users, movies = (table[c].combine_chunks().dictionary_encode() for c in ("user_id", "movie_id"))
            places = [x.indices.to_numpy().astype("int32").tobytes() for x in (users, movies)]
            arrays = [table[c].to_numpy().tobytes() for c in columns]
            names = [pa.ListArray.from_arrays([0, len(x.dictionary)], x.dictionary) for x in (users, movies)]
            return pa.table([pa.array([key[0].as_py()]), *names, *[pa.array([x]) for x in places + arrays]],
                            ["block", "users", "movies", "user", "movie", *columns])

        kinds = "block long, users array<long>, movies array<string>, user binary, movie binary"
        self.blocks = reliable_checkpoint(known.groupBy("block").applyInArrow(
            pack, ", ".join([kinds, *[f"{c} binary" for c in columns]])))
        self.places = reliable_checkpoint(self.blocks.select("block", F.explode("movies").alias("movie_id"))
                                          .groupBy("movie_id").agg(F.collect_list("block").alias("blocks")))

    def visit(self, values: DataFrame, work: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Rows of ``work(block, **values)`` for every block.

        ``values`` has one row for each movie_id; its other columns reach
        ``work`` as arrays in the order of the block's movies.
        """
        names, columns = [c for c in values.columns if c != "movie_id"], self.columns
        sent = values.join(self.places, "movie_id").select(F.explode("blocks").alias("block"), "movie_id", *names)

        def run(row: pa.Table, sent: pa.Table) -> pa.Table:
            block = Block(row, columns)
            order = pc.index_in(block.movies, value_set=sent["movie_id"].combine_chunks())
            return work(block, **{n: sent[n].combine_chunks().take(order).to_numpy(zero_copy_only=False) for n in names})

        return self.blocks.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(run, schema)
