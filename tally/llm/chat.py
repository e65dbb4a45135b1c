"""Chat formatting: conversations as marked-up text with a loss flag for every segment.

A template lists the roles with their headers, which of them are learned from, and which role may
follow which. Turn order is checked by a finite-state machine whose state is the last role. Text
inside a turn is escaped, so that it can never be taken for a mark, and can be read back. All of it
is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"
TEMPLATE = {
    # role: (header, whether its text is learned from, roles that may come before; None is the start)
    "system": ("### System: ", False, (None,)),
    "user": ("### User: ", False, (None, "system", "assistant")),
    "assistant": ("### Assistant: ", True, ("user",)),
}
# Other roles are written out between these.
OTHER = ("### [", "]: ")
# Turns that are put together in one step; longer conversations are joined from such blocks.
BLOCK = 512


def escape(text: Column) -> Column:
    """Backslashes break up the marks: none of ``</turn>``, ``##`` and ``]`` is left whole."""
    return F.regexp_replace(text, r"\\|(?<=<)/(?=turn>)|(?<=#)#|\]", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def header(role: Column, template: dict = TEMPLATE) -> Column:
    out = F.concat(F.lit(OTHER[0]), escape(role), F.lit(OTHER[1]))
    for name, (mark, _, _) in template.items():
        out = F.when(role == name, F.lit(mark)).otherwise(out)
    return out


def may_follow(before: Column, role: Column, template: dict = TEMPLATE) -> Column:
    """One step of the machine: whether ``role`` may come after ``before``; null is the start."""
    allowed = F.lit(False)
    for name, (_, _, earlier) in template.items():
        known = before.isin([r for r in earlier if r is not None])
        allowed = allowed | ((role == name) & F.when(before.isNull(), F.lit(None in earlier)).otherwise(known))
    return allowed


def format_chats(conversations: DataFrame, template: dict = TEMPLATE) -> DataFrame:
    """(conv_id, n_turns, valid, segments) for every conversation of (conv_id, turn, role, text).

    ``segments`` is an array of (text, loss): the header, the escaped text and the end mark of each
    turn. Their texts in a row are the formatted conversation. Turns are ordered by ``turn``, null
    first, then by role and text; null roles and texts count as empty. ``valid`` says whether the
    roles follow the template; conversations that do not are formatted all the same.
    """
    learned = F.col("role").isin([r for r, (_, loss, _) in template.items() if loss])
    turns = conversations.select(
        "conv_id", F.floor(F.col("turn") / BLOCK).alias("block"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    marked = F.array(segment(header(F.col("role"), template), F.lit(False)), segment(escape(F.col("text")), learned), segment(F.lit(END), F.lit(False)))
    rows = turns.select("conv_id", "block", F.struct("turn", "role", "text", marked.alias("segments")).alias("t"))
    blocks = rows.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("t")).alias("t"))

    def in_order(roles: str) -> Column:
        """Whether every role but the first may follow the one before it."""
        pairs = F.arrays_zip(F.slice(roles, 1, F.size(roles) - 1).alias("a"), F.slice(roles, 2, F.size(roles)).alias("b"))
        return F.forall(pairs, lambda p: may_follow(p["a"], p["b"], template))

    # A block is summed up by its first and last role, which is all that its neighbours need.
    summed = blocks.withColumn("roles", F.col("t.role")).select(
        "conv_id",
        F.struct(
            "block", F.element_at("roles", 1).alias("first"), F.element_at("roles", -1).alias("last"), in_order("roles").alias("fine"),
            F.size("t").alias("n"), F.flatten("t.segments").alias("segments"),
        ).alias("b"),
    )
    whole = summed.groupBy("conv_id").agg(F.array_sort(F.collect_list("b")).alias("b"))
    joints = F.arrays_zip(F.slice("b.last", 1, F.size("b") - 1).alias("a"), F.slice("b.first", 2, F.size("b")).alias("b"))
    start = may_follow(F.lit(None).cast("string"), F.element_at("b.first", 1), template)
    valid = start & F.forall("b.fine", lambda x: x) & F.forall(joints, lambda p: may_follow(p["a"], p["b"], template))
    return whole.select("conv_id", F.aggregate("b.n", F.lit(0), lambda a, n: a + n).alias("n_turns"), valid.alias("valid"), F.flatten("b.segments").alias("segments"))


def read_turns(formatted: Column, template: dict = TEMPLATE) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""

    def turn(piece: Column) -> Column:
        mark = F.regexp_extract(piece, r"(?s)^### \[((?:[^\\\]]++|\\.)*+)\]: ", 1)
        role, text = unescape(mark), F.substring(piece, F.length(mark) + len("".join(OTHER)) + 1, F.length(piece))
        for name, (head, _, _) in template.items():
            known = piece.startswith(head)
            role = F.when(known, F.lit(name)).otherwise(role)
            text = F.when(known, F.substring(piece, F.lit(len(head) + 1), F.length(piece))).otherwise(text)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, END, -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of every conversation, read back from its formatted text."""
    chats = format_chats(conversations).select("conv_id", "valid", "segments", F.array_join("segments.text", "").alias("formatted"))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = chats.select("conv_id", "valid", read_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("loss"), F.length("formatted").alias("size"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.col("size").cast("long").alias("formatted_chars"), "valid",
    )
