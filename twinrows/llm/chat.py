"""Chat conversations as training texts of limited length.

A conversation is cut into windows at turn borders. Running sums of the turns'
tokens decide where: a window takes turns until its budget is spent, less what
is set aside for context. Every later window repeats the system turn and up to
``history`` turns before its first one, within a quarter of the budget. A turn
longer than the budget stands in a window of its own.

A very long conversation is first cut into stretches of a fixed number of turns, each
of which starts a new window, so its turns are spread over many tasks. A stretch also
gets the system turn and the last turns of the one before, as context.

The loss mask covers the texts of assistant turns where they stand first;
repeated ones are context only. So over all windows each target counts once.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line break. Backslashes and
angle brackets inside roles and texts are escaped, so no text can open or close
a turn, and :func:`read_turns` gets back exactly what was written.

Turns go by number, then role and text; turns without a number come first. Null
roles and texts are empty. Repeated rows are turns of their own. Rows without a
conversation id form one conversation. An empty table gives an empty result.
Only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinrows.functions.joins import null_safe_join
from twinrows.operators.ordering import with_rank
from twinrows.session import stored

ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g"}
END = "</turn>\n"
TARGET = "assistant"
SYSTEM = "system"
#: Turns of a stretch. Conversations of fewer turns are cut by their token sums only.
STRETCH = 512
#: Why a turn is in a stretch, in the order of the turns there.
REPEATED, PRECEDING, OWN = 0, 1, 2
TOKEN = r"[\p{L}\p{N}]{1,6}|[^\s\p{L}\p{N}]"


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def in_stretches(turns: DataFrame, history: int, length: int) -> DataFrame:
    """The turns with the ``stretch`` they stand in, and why (``part``); turns that are context elsewhere come again.

    Only conversations longer than a stretch have their turns ranked, by a sort that is spread over tasks.
    """
    counts = stored(turns.groupBy("id").agg(F.count("*").alias("n")).where(F.col("n") > length), "long-conversations")
    long = null_safe_join(turns.withColumn("row", F.monotonically_increasing_id()), counts, ["id"])
    ranked = with_rank(long, [F.col(c) for c in ("turn", "role", "shown", "row")], "rank", ["id"])
    own = F.floor((F.col("rank") - 1) / length)
    last = F.floor((F.col("n") - 1) / length)
    place = ranked.withColumns({"own": own, "last": last})
    nothing = F.array().cast("array<bigint>")
    is_system = (F.col("rank") == 1) & (F.col("role") == SYSTEM)
    repeated = F.when(is_system & (F.col("last") > 0), F.sequence(F.lit(1).cast("long"), "last")).otherwise(nothing)
    at_end = (F.col("rank") > (F.col("own") + 1) * length - history) & (F.col("own") < F.col("last")) & ~is_system
    following = F.when(at_end, F.array(F.col("own") + 1)).otherwise(nothing)
    parts = [
        place.select(*turns.columns, F.explode(where).alias("stretch"), F.lit(part).alias("part"))
        for part, where in ((REPEATED, repeated), (PRECEDING, following), (OWN, F.array("own")))
    ]
    short = turns.join(counts, turns["id"].eqNullSafe(counts["id"]), "left_anti")
    whole = short.select("*", F.lit(0).cast("long").alias("stretch"), F.lit(OWN).alias("part"))
    return whole.unionByName(parts[0]).unionByName(parts[1]).unionByName(parts[2])


def chat_windows(
    turns: DataFrame,
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = 1024,
    history: int = 2,
    stretch: int = STRETCH,
) -> DataFrame:
    """(id, window, n_context, text, loss): ``loss`` lists start (from 1) and length of each target text.

    Windows are numbered from 0 in their order, without gaps up to ``stretch`` turns. Every
    further stretch, which must be longer than ``history``, goes on with the next multiple of ``stretch``.
    ``n_context`` turns at the start of a window repeat earlier ones. Tokens are
    estimated as pieces of up to six letters or digits, and single symbols.
    """
    if stretch <= history:
        raise ValueError("a stretch must be longer than the history")
    name, said = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    opening = F.concat(F.lit("<turn "), escaped(F.col("role")), F.lit(">"))
    lines = (
        turns.select(F.col(id).alias("id"), F.col(turn).alias("turn"), name.alias("role"), said.alias("said"))
        .withColumns({"opening": opening, "body": escaped(F.col("said"))})
        .select(
            "id",
            "turn",
            "role",
            F.concat("opening", "body", F.lit(END)).alias("shown"),
            F.length("opening").alias("lead"),
            F.length("body").alias("long"),
            (F.regexp_count("said", F.lit(TOKEN)) + 4).cast("long").alias("tokens"),
        )
    )
    placed = in_stretches(lines, history, stretch)
    so_far = Window.partitionBy("id", "stretch").orderBy("part", "turn", "role", "shown").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumn("upto", F.sum("tokens").over(so_far))
    fields = ["part", "turn", "role", "shown", "upto", "lead", "long"]
    talks = summed.groupBy("id", "stretch").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("turns"), F.count_if(F.col("part") != OWN).cast("int").alias("given")
    )
    opening = F.col("turns")[0]
    leads = (opening["part"] == REPEATED) | ((F.col("stretch") == 0) & (opening["role"] == SYSTEM))
    talks = talks.withColumn("system", F.when(leads, opening["upto"]).otherwise(0))
    # Positions count from 1. A window starts where the sum since the last start exceeds the room.
    starts = F.expr(f"""
        aggregate(sequence(given + 2, greatest(size(turns), given + 2)),
            struct(if(given > 0, turns[greatest(given, 1) - 1].upto, system) as base, array(given + 1) as starts), (s, i) ->
            if(get(turns, i - 1).upto - s.base > {budget - budget // 4} - system,
               struct(turns[i - 2].upto as base, concat(s.starts, array(i)) as starts), s), s -> s.starts)
    """)
    windows = F.expr(f"""
        transform(starts, (a, k) -> struct(
            stretch * {stretch} + k as window, a as first, coalesce(get(starts, k + 1), size(turns) + 1) as next,
            if(a = 1, array(), filter(sequence(greatest(a - {history}, if(system > 0, 2, 1)), greatest(a - 1, 1)), j ->
                j < a and (system = 0 or j > 1) and turns[a - 2].upto - if(j > 1, turns[j - 2].upto, 0) <= {budget // 4})) as before))
    """)
    parts = F.expr("""
        transform(windows, w -> struct(w.window, w.first,
            concat(if(w.first > 1 and system > 0, slice(turns, 1, 1), array()),
                   transform(w.before, j -> turns[j - 1])) as context,
            slice(turns, w.first, w.next - w.first) as fresh))
    """)
    one = talks.withColumn("starts", starts).withColumn("windows", windows).select("id", F.explode(parts).alias("w")).select("id", "w.*")
    loss = F.expr(f"""
        aggregate(fresh, struct(aggregate(context, 0, (n, t) -> n + length(t.shown)) as at,
                                cast(array() as array<struct<start:int,length:int>>) as loss),
            (s, t) -> struct(s.at + length(t.shown) as at,
                if(t.role = '{TARGET}', concat(s.loss, array(struct(s.at + t.lead + 1 as start, t.long as length))), s.loss) as loss),
            s -> s.loss)
    """)
    shown = F.array_join(F.transform(F.concat("context", "fresh"), lambda t: t["shown"]), "")
    return one.select(F.col("id").alias(id), "window", F.size("context").alias("n_context"), shown.alias("text"), loss.alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a window's text."""
    pieces = F.split(text, END)
    said = F.slice(pieces, 1, F.size(pieces) - 1)
    head = F.transform(said, lambda x: F.struct(F.substring_index(x, ">", 1).alias("head"), x.alias("all")))
    return F.transform(
        head,
        lambda x: F.struct(
            unescaped(F.substring(x["head"], F.lit(len("<turn ") + 1), F.length(x["head"]))).alias("role"),
            unescaped(F.substring(x["all"], F.length(x["head"]) + 2, F.length(x["all"]))).alias("text"),
        ),
    )


def target_text(text: Column, loss: Column) -> Column:
    """All text under the loss mask of a window."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(text, s["start"], s["length"]))), "")
