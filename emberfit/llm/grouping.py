"""Skew-tolerant group aggregation, and document filtering that avoids shuffling the texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberfit.llm.checkpoints import checkpoint_and_free_shuffles
from emberfit.runtime import task_count

ROWS_PER_SALT = 256
SALTED_GROUPS = 10_000
BITMAP_WORDS = 1 << 21


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], *aggregates: Column, having: Column | None = None
) -> DataFrame:
    """Add ``group_size`` and other per-group aggregates to each row. Keys must not be null.

    Unlike a window function, this never requires a whole group to fit in one partition. Aggregates
    are computed map-side first. When joining them back, the ``SALTED_GROUPS`` largest groups are
    salted across tasks, and no other group can hold more than ``1 / SALTED_GROUPS`` of all rows.
    Rows in groups that fail ``having`` are dropped. ``df`` is read twice.
    """
    groups = df.groupBy(*by).agg(F.count("*").alias("group_size"), *aggregates)
    groups = checkpoint_and_free_shuffles(
        groups if having is None else groups.filter(having)
    )

    group_size = F.col("group_size")
    required_salts = F.least(
        F.ceil(group_size / ROWS_PER_SALT), F.lit(task_count(df.sparkSession))
    )
    hot_keys = (
        groups.filter(group_size > ROWS_PER_SALT)
        .orderBy(group_size.desc(), *by)
        .limit(SALTED_GROUPS)
    )
    hot_keys = F.broadcast(hot_keys.select(*by, required_salts.alias("_salts")))
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(join_side: DataFrame, salt: Column) -> DataFrame:
        return (
            join_side.join(hot_keys, list(by), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_rows = add_salt(df, F.pmod(F.xxhash64(*df.columns), n_salts))
    replicated_groups = add_salt(groups, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(replicated_groups, [*by, "_salt"]).drop("_salt")


def drop_singleton_groups(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Apply :func:`with_group_aggregates`, keeping only groups with more than one row."""
    return with_group_aggregates(df, by, *aggregates, having=F.col("group_size") > 1)


def prefilter_by_ids(
    docs: DataFrame, target_ids: DataFrame, n_words: int = BITMAP_WORDS
) -> DataFrame:
    """Return all rows of ``docs`` whose ``doc_id`` is in ``target_ids``, plus any false positives.

    The ids are hashed into a bitmap of at most ``n_words`` 64-bit words, which is broadcast to
    avoid shuffling the documents. The false positive rate rises as the bitmap fills up.
    """
    id_hash = F.xxhash64("doc_id")
    word_index = F.pmod(F.shiftright(id_hash, 6), n_words)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(id_hash, 64).cast("int")
    )
    bitmap = target_ids.groupBy(word_index.alias("_word_no")).agg(
        F.bit_or(bit_mask).alias("_word")
    )
    is_set = (word_index == F.col("_word_no")) & (
        F.col("_word").bitwiseAND(bit_mask) != 0
    )
    return docs.join(F.broadcast(bitmap), is_set, "left_semi")
