"""The prefix tree of conversations: which turns they begin with in common.

Every turn has a number of fixed width, made of a hash of role and text and of the text's
length, with the highest byte first. A conversation is the chain of its turns' numbers.
Equal conversations are counted once; the others are dealt to tasks by ranges of their
order, and each task builds a radix tree of its own. Only depths where a turn ends are
nodes. Conversations that share a beginning lie next to each other, so the few nodes that
two tasks both have are those on the paths to the ends of their ranges. They are added up.
"""

from __future__ import annotations

from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.radix_tree import Branch, bottom_up, insert
from tickwise.llm.tables import stored

TURN_BYTES = 12
CHUNK = 256
SMALL_ROWS = 100_000
_SCHEMA = (
    "conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, node binary, parent binary"
)
_COLUMNS = [column.split()[0] for column in _SCHEMA.split(", ")]


def _turn_number(role: str, text: str) -> Column:
    """Hash of a turn and bytes of its text, as hexadecimal digits of fixed width."""
    role_, text_ = (F.coalesce(c, F.lit("")) for c in (role, text))
    return F.concat(F.lpad(F.hex(F.xxhash64(role_, text_)), 16, "0"), F.lpad(F.hex(F.octet_length(text_)), 8, "0"))


def _chains(turns: DataFrame, members: DataFrame | None, conv: str, order: str, role: str, text: str) -> DataFrame:
    """Every distinct sequence of turns, with the number, the least id and a digest of the conversations that have it."""
    rows = turns.select(F.col(conv).alias("conv"), F.struct(F.col(order).alias("turn"), _turn_number(role, text).alias("id")).alias("own"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col(conv).alias("conv")), allowMissingColumns=True)
    chain = F.array_join(F.sort_array(F.collect_list("own")).getField("id"), "")
    ids = F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",")
    parts = (
        rows.where("conv is not null").groupBy("conv").agg(F.unhex(chain).alias("chain"))
        .groupBy("chain", F.floor(F.col("conv") / CHUNK).alias("part"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("conv").alias("first"), ids.alias("ids"))
    )
    return parts.groupBy("chain").agg(
        F.sum("n").alias("n"),
        F.min("first").alias("first"),
        F.sha2(F.array_join(F.sort_array(F.collect_list(F.struct("part", "ids"))).getField("ids"), ","), 256).alias("ends"),
    )


def _with_borders(chains: DataFrame) -> DataFrame:
    """Chains by range of their order; each range also knows its own last chain and the one before it."""
    ranges = stored(
        chains.repartitionByRange("chain").withColumns({"part": F.spark_partition_id(), "border": F.lit("")}), "chains"
    )
    last = ranges.groupBy("part").agg(F.max("chain").alias("chain"))
    last = last.withColumn("next", F.lead("part").over(Window.orderBy("part"))).where("next is not null")
    own = last.select("part", "chain", F.lit("last").alias("border"))
    before = last.select(F.col("next").alias("part"), "chain", F.lit("before").alias("border"))
    return ranges.unionByName(own.unionByName(before), allowMissingColumns=True)


def _prefix_ids(chain: bytes | None) -> list[bytes]:
    """An id for each beginning of a chain."""
    seen = blake2b(digest_size=16)
    out = [seen.digest()]
    for at in range(0, len(chain or b""), TURN_BYTES):
        seen.update(chain[at : at + TURN_BYTES])
        out.append(seen.digest())
    return out


class _Sum:
    """What is known of the part of the tree below some point."""

    __slots__ = ("chain", "n", "first", "children", "leaves", "saved", "before", "last", "rows")

    def __init__(self):
        self.chain, self.first = None, None
        self.n = self.children = self.leaves = self.saved = 0
        self.before = self.last = False
        self.rows: list[int] = []

    def add(self, other: _Sum) -> None:
        self.chain = other.chain
        self.n += other.n
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.before |= other.before
        self.last |= other.last
        self.rows += other.rows
        self.first = min((f for f in (self.first, other.first) if f is not None), default=None)


def _nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one range.

    A node on the path to the chain before the range is counted as new where it began, so
    not here. Whether the range's last chain goes on is seen in the next range only.
    """
    borders = dict(zip(rows["border"], rows["chain"], strict=True))
    before, last = borders.get("before"), borders.get("last")
    root = Branch(b"")
    for chain, n, first, ends in rows.loc[rows["border"] == "", ["chain", "n", "first", "ends"]].itertuples(index=False):
        insert(root, chain, (chain, int(n), int(first), ends))
    if before is not None:
        insert(root, before, (before, 0, None, None))
    before_ids, last_ids = _prefix_ids(before), _prefix_ids(last)

    out: list[list] = []
    below: dict[int, _Sum] = {}
    for branch, end in bottom_up(root):
        total, ends = _Sum(), None
        for child in branch.branches():
            total.add(below.pop(id(child)))
        if branch.value:
            total.chain, n, first, ends = branch.value
            total.n += n
            total.first = min((f for f in (total.first, first) if f is not None), default=None)
            total.before |= total.chain == before
            total.last |= total.chain == last
            total.leaves += not branch.children and total.chain != last
        start = end - len(branch.path) if branch.path else -1
        for depth in range(end // TURN_BYTES, start // TURN_BYTES, -1):
            at = depth * TURN_BYTES
            size = int.from_bytes(total.chain[max(0, at - 4) : at], "big")
            total.saved += size * (total.n - (not total.before))
            node = before_ids[depth] if total.before else last_ids[depth] if total.last else None
            for row in total.rows:
                out[row][1 if node is None else -1] = total.first if node is None else node
            counts = [total.n, total.children, total.leaves, total.saved]
            out.append([total.first, None, depth, *counts, ends if at == end else None, node, None])
            total.rows, total.children = [len(out) - 1], int(not total.before)
        below[id(branch)] = total
    return pd.DataFrame(out, columns=_COLUMNS, dtype=object)


def conversation_tree(
    turns: DataFrame,
    members: DataFrame | None = None,
    conv: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one at depth 0.

    ``conv_id`` is the least id of the ``n_convs`` conversations that begin so, and
    ``parent_conv_id`` that of the beginning one turn shorter. ``n_children`` counts the
    beginnings one turn longer, ``n_leaves`` the complete conversations below that nothing
    continues, and ``saved_tokens`` the bytes of text that need no second look if shared
    beginnings below are read once. ``ends_sha256`` is a digest of the ids of the
    conversations that end here, in order and joined by commas.

    Turns are taken by ``order``, NULL first; of turns at one place the order is arbitrary
    but the same everywhere. A NULL role or text counts as empty. Ids are whole numbers;
    turns without one are left out. ``members`` may name all conversations, so that those
    without turns count too. No conversations give no rows.
    """
    nodes = stored(
        _with_borders(_chains(turns, members, conv, order, role, text)).groupBy("part").applyInPandas(_nodes, _SCHEMA),
        "conversation-nodes",
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    cut = stored(
        nodes.where("node is not null")
        .groupBy("node")
        .agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"), F.max("parent").alias("parent")),
        "shared-nodes",
    )
    above = cut.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    above = F.broadcast(above) if cut.count() <= SMALL_ROWS else above
    whole = nodes.where("node is null")
    below_cut = whole.where("parent is not null").unionByName(cut, allowMissingColumns=True).join(above, "parent", "left")
    out = whole.where("parent is null").unionByName(below_cut, allowMissingColumns=True)
    return out.select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
