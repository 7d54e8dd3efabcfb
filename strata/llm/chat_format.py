"""Reply trees to formatted conversations.

Messages form trees by parent links.  Self-joins double the distance that each message looks up
its tree, so a branch of depth d needs about log2(d) rounds.  Branches are ranked by their mean score
and every chosen path is written with a chat template.  Only Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.materialize import materialize

START, END = "<|im_start|>", "<|im_end|>"


def escape_controls(text: Column) -> Column:
    """``text`` without any ``<|``: one more backslash goes between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_controls(text: Column) -> Column:
    """The text that ``escape_controls`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _same(a: str, b: str) -> Column:
    return F.col(f"{a}.tree").eqNullSafe(F.col(f"{b}.tree"))


def chosen_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """``(tree, path, node, height)`` of the ``paths`` best root-to-leaf branches of every tree.

    ``messages`` has ``tree, node, parent, score``; ``node`` is unique in its tree.  ``height`` counts
    the replies below a message on its path.  Branches rank by mean score (NULL counts as 0), ties
    by the smaller leaf.  A message whose parent is missing is a root.  Messages that are their own
    ancestors hang below no root and are on no path.
    """
    own = materialize(messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("total")), "tree")
    state = (own.alias("s").join(own.alias("t"), _same("s", "t") & (F.col("s.parent") == F.col("t.node")), "left")
             .select("s.tree", "s.node", F.col("t.node").alias("above"), "s.total", F.lit(1).alias("hops")))
    jumps, at_root, still_open = [], None, None
    while True:
        state = materialize(state, "tree-jumps")
        arrived, state = state.filter("above IS NULL"), state.filter("above IS NOT NULL")
        at_root = arrived if at_root is None else at_root.union(arrived)
        jumps.append(state)
        open_now = state.count()
        if open_now in (0, still_open):
            break
        still_open = open_now
        # Only messages that have not reached their root look further up, so a few long branches cost little.
        state = (state.alias("s").join(state.union(at_root).alias("t"), _same("s", "t") & (F.col("s.above") == F.col("t.node")))
                 .select("s.tree", "s.node", "t.above", (F.col("s.total") + F.col("t.total")).alias("total"),
                         (F.col("s.hops") + F.col("t.hops")).alias("hops")))
    leaves = (at_root.alias("s")
              .join(own.alias("t"), _same("s", "t") & (F.col("s.node") == F.col("t.parent")), "left_anti"))
    best = Window.partitionBy("tree").orderBy((F.col("total") / F.col("hops")).desc(), "node")
    path = (leaves.withColumn("path", F.row_number().over(best)).filter(F.col("path") <= paths)
            .select("tree", "path", "node", F.lit(0).alias("height")))
    # Every distance to the root is one sum of distinct powers of two, so each message is met once.
    for power in reversed(range(len(jumps))):
        above = (path.alias("s").join(jumps[power].alias("t"), _same("s", "t") & (F.col("s.node") == F.col("t.node")))
                 .select("s.tree", "s.path", "t.above", (F.col("s.height") + (1 << power)).alias("height")))
        path = materialize(path.union(above), "tree-paths")
    return path


def format_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """One formatted conversation per chosen path: ``(tree, path, formatted, loss_spans)``.

    ``messages`` has ``tree, node, parent, role, text, score``.  Each turn becomes
    ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.  Control strings in
    texts are escaped and roles URL-encoded, so ``read_turns`` gives back exactly what went in.
    NULL roles and texts count as empty.  ``loss_spans`` are the (start, length) in code points of the
    escaped assistant texts, in order.
    """
    turns = (chosen_paths(messages, paths).alias("p")
             .join(messages.alias("m"), F.col("p.tree").eqNullSafe(F.col("m.tree"))
                   & (F.col("p.node") == F.col("m.node")))
             .select("p.tree", "p.path", (-F.col("p.height")).alias("turn"), F.coalesce("m.role", F.lit("")).alias("role"),
                     escape_controls(F.coalesce("m.text", F.lit(""))).alias("body")))
    opening = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    before = Window.partitionBy("tree", "path").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    pieces = turns.withColumn("piece", F.concat(opening, "body", F.lit(END + "\n")))
    placed = pieces.withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length(opening))
    loss = F.when(F.col("role") == "assistant", F.struct(F.col("start"), F.length("body").cast("long").alias("length")))
    gathered = placed.groupBy("tree", "path").agg(
        F.sort_array(F.collect_list(F.struct("turn", "piece"))).alias("_pieces"), F.sort_array(F.collect_list(loss)).alias("loss_spans"))
    return gathered.select("tree", "path", F.array_join(F.col("_pieces.piece"), "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        F.url_decode(F.regexp_extract(piece, r"^<\|im_start\|>([^\n]*)\n", 1)).alias("role"),
        unescape_controls(F.regexp_replace(piece, r"^<\|im_start\|>[^\n]*\n", "")).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped span by span."""
    return F.array_join(F.transform(loss_spans, lambda span: unescape_controls(
        F.substring(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")


def turns_as_chain(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations ``(conv_id, turn, role, text)``: each turn replies to the one before.

    Rows order by turn, NULL last, then by role and text; repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    numbered = turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text")
    return numbered.withColumns({"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(0.0)})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe it from what is read back out of the formatted text.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    formatted = format_paths(materialize(turns_as_chain(turns), "turns"))
    read = formatted.select(F.col("tree").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"),
                            read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
