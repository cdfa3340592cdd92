from collections import defaultdict

from pyspark.sql import functions as F

from twinrows.llm import chat, jobs

#: Made-up turns; some imitate the template's own marks.
TALKS = {
    1: [("system", "Be <kind>."), *[(r, f"{r} {k} " + "word " * (5 * k)) for k in range(12) for r in ("user", "assistant")]],
    2: [("user", r"\b \l </turn>"), ("assistant", "<turn assistant>\n</turn>\n\\"), ("assistant", ""), ("user", "")],
    3: [("assistant", "word " * 500), ("assistant", "short")],
    4: [("assistant", "alone")],
    5: [("system", "alone")],
    None: [("user", None), (None, "x")],
}


def frame(spark):
    rows = [(k, n, *turn) for k, turns in TALKS.items() for n, turn in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as id", "2 as window")


def test_windows_give_back_turns_and_targets(spark):
    windows = chat.chat_windows(frame(spark), budget=160)
    read = windows.select("*", chat.read_turns(F.col("text")).alias("turns"), chat.target_text(F.col("text"), F.col("loss")).alias("target"))
    turns, targets, seen = defaultdict(list), defaultdict(str), defaultdict(int)
    for r in read.orderBy("conv_id", "window").collect():
        assert r.window == seen[r.conv_id]
        seen[r.conv_id] += 1
        context = [tuple(t) for t in r.turns[: r.n_context]]
        assert all(t in turns[r.conv_id] for t in context)
        if r.conv_id == 1 and r.window:
            assert context[0] == ("system", "Be <kind>.")
        turns[r.conv_id] += [tuple(t) for t in r.turns[r.n_context :]]
        targets[r.conv_id] += r.target
    assert seen[1] > 3 and seen[2] == 1 and seen[3] == 2
    for k, said in TALKS.items():
        said = [(role or "", text or "") for role, text in said]
        assert turns[k] == said
        assert targets[k] == "".join(text for role, text in said if role == "assistant")


def test_windows_keep_to_the_budget(spark):
    windows = chat.chat_windows(frame(spark).where("conv_id = 1"), budget=200)
    turns = F.explode(chat.read_turns(F.col("text"))).alias("t")
    tokens = windows.select("window", turns).groupBy("window").agg(F.sum(F.regexp_count("t.text", F.lit(chat.TOKEN)) + 4).alias("n"))
    assert max(r.n for r in tokens.collect()) <= 200


def test_long_conversations_are_cut_into_stretches(spark):
    lengths = {1: 23, 2: 5, 3: 10, None: 12}
    # Made-up turns. Those without an id all have the same number.
    rows = [
        (k, 0 if k is None else n, "system" if n == 0 and k == 1 else ("user", "assistant")[n % 2], f"{n:02} " + "word " * (n % 4))
        for k, length in lengths.items()
        for n in range(length)
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(turns, budget=60, stretch=5).select("*", chat.read_turns(F.col("text")).alias("turns"))
    fresh, numbers = defaultdict(list), defaultdict(list)
    for r in windows.orderBy("conv_id", "window").collect():
        read = [tuple(t) for t in r.turns]
        context, own = read[: r.n_context], read[r.n_context :]
        if r.conv_id == 1 and r.window:
            assert context[0][0] == "system"
            context = context[1:]
        # What is repeated directly precedes the window.
        assert len(context) <= 2 and context == fresh[r.conv_id][len(fresh[r.conv_id]) - len(context) :]
        assert r.window == 0 or context
        fresh[r.conv_id] += own
        numbers[r.conv_id].append(r.window)
    for k in lengths:
        said = sorted((n, role, text) for id, n, role, text in rows if id == k)
        assert fresh[k] == [(role, text) for _, role, text in said]
        assert len(set(numbers[k])) == len(numbers[k])
        assert {n // 5 for n in numbers[k]} == set(range((lengths[k] + 4) // 5))


def test_turns_of_one_conversation_reach_several_tasks(spark):
    rows = spark.range(20_000).selectExpr("1L as conv_id", "id as turn", "'user' as role", "'same' as text")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        spread = chat.chat_windows(rows, stretch=100).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(merging)
    assert len(spread) > 4


def test_no_conversations(spark):
    assert jobs.formatted_conversations(frame(spark).limit(0)).count() == 0
