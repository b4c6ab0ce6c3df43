"""Selection of the best root-to-leaf paths in reply trees, using Spark SQL self-joins.

The traversal uses pointer jumping: each iteration joins every message to its current ancestor,
doubling the distance covered. A tree of depth d takes log d iterations to compute each leaf's depth
and score, and another log d to expand the selected leaves into paths. Rows stay narrow throughout:
paths are never stored as arrays, trees are never collected, and texts are joined only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
    nanvl,
    nullif,
    row_number,
    struct,
    try_divide,
)

from duecourse.llm.corpus import deduplicate_by_id, null_to_empty, stored_step
from duecourse.operators.reshape import union_all
from duecourse.sources.workspace import materialize

_MESSAGE_KEYS = ["tree_id", "message_id"]
_PATH_SUM_COLUMNS = ("depth", "scored", "total")


def turns_to_trees(conversations: DataFrame) -> DataFrame:
    """Convert (``conv_id``, ``turn``, ``role``, ``text``) rows into linear reply trees.

    Each message's parent is the previous turn, and all rows are kept. Ties on ``turn`` are broken
    by role and then text, and null turns sort last.
    """
    turns = conversations.select(
        col("conv_id").alias("tree_id"),
        "turn",
        null_to_empty("role"),
        null_to_empty("text"),
    )
    turn_window = Window.partitionBy("tree_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered = turns.withColumn("message_id", row_number().over(turn_window))
    parent_id = nullif(col("message_id") - 1, lit(0)).alias("parent_id")
    score = lit(None).cast("double").alias("score")
    return numbered.select(*_MESSAGE_KEYS, parent_id, "role", "text", score)


def select_best_paths(messages: DataFrame, top_k: int = 1) -> DataFrame:
    """Return the messages on each tree's ``top_k`` best paths, one row per path and message.

    The input columns are ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and
    ``score``. The output columns are ``tree_id``, ``branch`` (1 is the best), ``path_score``,
    ``position`` (1-based), ``message_id``, ``role`` and ``text``.

    Paths are ranked by mean score, ignoring nulls and NaNs, with unscored paths last. Ties are
    broken by the longer path, then the smaller leaf id. A message is a root if its parent is null
    or missing from its tree. Messages whose ancestor chain ends in a cycle are excluded. Rows with
    a null tree or message id are dropped, and the rest are deduplicated on those two keys.
    """

    def build_paths() -> DataFrame:
        columns = [
            *_MESSAGE_KEYS,
            "parent_id",
            null_to_empty("role"),
            null_to_empty("text"),
            "score",
        ]
        deduplicated = deduplicate_by_id(
            materialize(messages.select(columns)), _MESSAGE_KEYS
        )
        path_sums, jump_tables = _compute_path_sums_and_ancestors(deduplicated)
        parents = deduplicated.select(
            "tree_id", col("parent_id").alias("message_id")
        ).distinct()
        path_nodes = _expand_ancestors(
            _select_best_leaves(
                path_sums.join(parents, _MESSAGE_KEYS, "left_anti"), top_k
            ),
            jump_tables,
        )
        return path_nodes.join(deduplicated, _MESSAGE_KEYS).select(
            "tree_id", "branch", "path_score", "position", "message_id", "role", "text"
        )

    return stored_step(messages.sparkSession, build_paths)


def _compute_path_sums_and_ancestors(
    messages: DataFrame,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the sums along each message's path from the root, and the jump tables.

    Jump table k maps a message to its ancestor 2^k levels above, in the ``up`` column.
    """
    score = nanvl(col("score").cast("double"), lit(None))
    message_id = col("message_id")
    parent_lookup = messages.select(
        "tree_id", message_id.alias("parent_id"), message_id.alias("up")
    )
    state = materialize(
        messages.join(parent_lookup, ["tree_id", "parent_id"], "left").select(
            *_MESSAGE_KEYS,
            "up",
            lit(1).cast("long").alias("depth"),
            score.isNotNull().cast("long").alias("scored"),
            coalesce(score, lit(0.0)).alias("total"),
        )
    )
    resolved = []
    jump_tables = []
    previous_count = None
    while True:
        resolved.append(state.where(col("up").isNull()))
        pending = state.where(col("up").isNotNull())
        # If an iteration resolves no messages, the rest lead into cycles and never reach a root.
        if (pending_count := pending.count()) in (0, previous_count):
            return union_all(resolved), jump_tables
        jump_tables.append(pending.select(*_MESSAGE_KEYS, "up"))
        ancestors = union_all([*resolved, pending]).select(
            "tree_id",
            message_id.alias("up"),
            struct("up", *_PATH_SUM_COLUMNS).alias("above"),
        )
        sums = [
            (col(name) + col("above")[name]).alias(name) for name in _PATH_SUM_COLUMNS
        ]
        joined = pending.join(ancestors, ["tree_id", "up"])
        state = materialize(joined.select(*_MESSAGE_KEYS, "above.up", *sums))
        previous_count = pending_count


def _select_best_leaves(leaves: DataFrame, top_k: int) -> DataFrame:
    # Spark pushes the rank limit below the shuffle, so each task emits only its top k per tree.
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc_nulls_last("path_score"), desc("depth"), "message_id"
    )
    return (
        leaves.withColumn("path_score", try_divide("total", "scored"))
        .withColumn("branch", row_number().over(rank_window))
        .where(col("branch") <= top_k)
        .select(*_MESSAGE_KEYS, "branch", "path_score", col("depth").alias("position"))
    )


def _expand_ancestors(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Return the leaves and all their ancestors.

    The longest jumps are applied first to keep the intermediate results small.
    """
    path_nodes = [materialize(leaves)]
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        updates = {"message_id": col("up"), "position": col("position") - 2**level}
        path_nodes.append(
            materialize(
                union_all(path_nodes)
                .join(jump_table, _MESSAGE_KEYS)
                .withColumns(updates)
                .drop("up")
            )
        )
    return union_all(path_nodes)
