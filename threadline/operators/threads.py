"""Message threading: typed ingest, de-duplication, root resolution and case assembly.

A support case is a customer's root message plus the brand's replies anywhere
below it in the reply forest.  Roots are found by pointer doubling (each round
joins every unresolved message with the state of its current jump target, so
the number of rounds grows with log2 of the chain depth, not the depth), with
an exact treatment of reply cycles.  Each round's state is checkpointed to the
shared folder, which bounds lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadline.functions.text import (
    WORD_CLASS,
    WORD_RUN,
    literal_pattern,
    normalize_ws,
    strip,
    strip_leading_mention,
    whitespace_words,
)
from threadline.sources.workspace import materialize, materialize_observed

MESSAGE_COLUMNS = [
    "tweet_id",
    "author_id",
    "inbound",
    "created_at",
    "text",
    "in_response_to_tweet_id",
    "row_pos",
]

CASE_COLUMNS = [
    "case_id",
    "customer_id",
    "customer_text",
    "created_at",
    "first_agent_reply",
    "agent_replies",
    "is_resolved",
]

DEFAULT_BRAND = "NimbusHelp"


# --------------------------------------------------------------------------- ingest


def parse_created_at(c: Column) -> Column:
    """Parse ``'Mon Feb 02 00:00:04 +0000 2026'`` to a UTC instant; NULL when unparseable.

    Spark's parser does not accept day-of-week names, so the weekday is checked
    by shape and dropped before parsing the rest.
    """
    shape = r"^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4})$"
    core = F.regexp_extract(c, shape, 1)
    return F.when(core != "", F.try_to_timestamp(core, F.lit("MMM dd HH:mm:ss Z yyyy")))


def ingest_messages(tweets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw export into the typed message table and a quarantine table.

    Rows without a message id cannot be threaded; they go to quarantine with a
    reason instead of being silently dropped.  Every other row is kept as is
    (repeated ids included), with ``created_ts`` parsed from ``created_at``.
    """
    typed = tweets.where(F.col("tweet_id").isNotNull()).select(
        "tweet_id",
        "author_id",
        "inbound",
        parse_created_at(F.col("created_at")).alias("created_ts"),
        "text",
        "in_response_to_tweet_id",
        "row_pos",
    )
    quarantine = tweets.where(F.col("tweet_id").isNull()).select(
        F.lit("null_tweet_id").alias("reason"), *tweets.columns
    )
    return typed, quarantine


def ingest_counts(tweets: DataFrame) -> DataFrame:
    """One row: input, kept and quarantined row counts of an ingest run."""
    return tweets.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("tweet_id").isNotNull()).alias("kept_rows"),
        F.count_if(F.col("tweet_id").isNull()).alias("quarantined_rows"),
    )


# --------------------------------------------------------------------------- dedupe


def dedupe_messages(tweets: DataFrame) -> DataFrame:
    """One row per non-NULL message id: the copy latest in file order wins.

    ``max_by`` aggregates partially on the map side, so heavy duplication of
    one id never moves more than one candidate row per partition.
    """
    rest = [c for c in MESSAGE_COLUMNS if c != "tweet_id"]
    return (
        tweets.where(F.col("tweet_id").isNotNull())
        .groupBy("tweet_id")
        .agg(F.max_by(F.struct(*rest), F.col("row_pos")).alias("m"))
        .select("tweet_id", *[F.col(f"m.{c}").alias(c) for c in rest])
    )


def message_links(tweets: DataFrame, brand: str) -> DataFrame:
    """What threading needs of :func:`dedupe_messages`: ids, ``row_pos``, ``inbound`` and whether the brand wrote it (``own``).

    Texts stay where they are; :func:`latest_copies` gets those that are wanted.
    """
    columns = {"in_response_to_tweet_id": F.col("in_response_to_tweet_id"), "inbound": F.col("inbound"), "own": F.col("author_id") == F.lit(brand)}
    latest = [F.max_by(c, F.col("row_pos")).alias(name) for name, c in columns.items()]
    return tweets.where(F.col("tweet_id").isNotNull()).groupBy("tweet_id").agg(F.max("row_pos").alias("row_pos"), *latest)


def latest_copies(tweets: DataFrame, wanted: DataFrame) -> DataFrame:
    """The messages named in ``wanted(tweet_id, latest)``, where ``latest`` is the last ``row_pos`` of the id."""
    return tweets.join(wanted, "tweet_id").where(F.col("row_pos") >= F.col("latest")).drop("latest").dropDuplicates(["tweet_id"])


# --------------------------------------------------------------------------- roots


def _checkpointed(df: DataFrame) -> DataFrame:
    return materialize(df, "thread-state")


def _with_pending(state: DataFrame) -> tuple[DataFrame, int]:
    """Write the state once; the write also counts the unresolved nodes."""
    out, m = materialize_observed(state, "thread-state", pending=F.count_if(~F.col("done")))
    return out, int(m["pending"] or 0)


def _jump(moving: DataFrame, finished: DataFrame) -> DataFrame:
    """One pointer-doubling round: the new state of the ``moving`` nodes, whose targets are all in either table."""
    lookup = finished.unionByName(moving).select(
        F.col("node").alias("tgt"),
        F.col("tgt").alias("t2"),
        F.col("dist").alias("d2"),
        F.col("done").alias("done2"),
        F.col("found").alias("f2"),
    )
    return moving.join(lookup, "tgt").select(
        "node",
        F.col("t2").alias("tgt"),
        (F.col("dist") + F.col("d2")).alias("dist"),
        F.col("done2").alias("done"),
        F.col("f2").alias("found"),
    )


def _resolve(state: DataFrame) -> tuple[DataFrame, int]:
    """Pointer-double until every node whose walk ends is resolved; return the state and what is left.

    After round r a node is resolved exactly when its depth is at most some
    bound that grows with r, and a reply chain holds a node at every depth
    from its root down.  So while an acyclic node is still unresolved, some
    node of its chain gets resolved in each round; a round that resolves
    nothing proves every node left reaches a cycle.  Only nodes that still
    move are written again.
    """
    state, pending = _with_pending(state)
    finished, moving = state.where(F.col("done")), state.where(~F.col("done"))
    while pending > 0:
        state, left = _with_pending(_jump(moving, finished))
        finished, moving = finished.unionByName(state.where(F.col("done"))), state.where(~F.col("done"))
        if left == pending:
            break
        pending = left
    return finished.unionByName(moving), pending


def _cycle_roots(stuck: DataFrame, n_stuck: int, edges: DataFrame) -> DataFrame:
    """Roots of nodes whose walk enters a cycle.

    ``stuck(node)`` are those ``n_stuck`` nodes, ``edges(node, parent)`` all parent links.
    The first node reached twice is the cycle entry: a cycle node is its own
    root after a full lap (hops = cycle length); a tail node's root is the
    cycle node it enters, hops = tail distance + cycle length.
    """
    n = n_stuck
    links = stuck.join(edges, "node", "inner").select("node", F.col("parent").alias("tgt"))
    # Jump 2**k >= n steps: every jump target is then on a cycle, and the
    # minimum id over the covered stretch labels the cycle.
    state = _checkpointed(links.withColumn("seg_min", F.col("node")))
    k = 0
    while 2**k < max(n, 1):
        nxt = state.select(
            F.col("node").alias("tgt"), F.col("tgt").alias("t2"), F.col("seg_min").alias("m2")
        )
        state = _checkpointed(
            state.join(nxt, "tgt", "left").select(
                "node",
                F.coalesce("t2", "tgt").alias("tgt"),
                F.least("seg_min", F.coalesce("m2", "seg_min")).alias("seg_min"),
            )
        )
        k += 1
    on_cycle = state.select(F.col("tgt").alias("node")).distinct()
    labels = state.join(on_cycle, "node", "left_semi").select("node", F.col("seg_min").alias("cycle"))
    lengths = labels.groupBy("cycle").agg(F.count(F.lit(1)).alias("cycle_len"))
    cycle_nodes = labels.join(lengths, "cycle").select("node", "cycle_len", "cycle")
    cycle_result = cycle_nodes.select(
        "node",
        F.col("node").alias("root_id"),
        F.col("cycle_len").alias("hops"),
        F.lit(True).alias("root_found"),
        F.col("cycle").alias("thread"),
    )
    tails = links.join(cycle_nodes, "node", "left_anti")
    entry = cycle_nodes.select(
        "node",
        F.col("node").alias("tgt"),
        F.lit(0).cast("long").alias("dist"),
        F.lit(True).alias("done"),
        F.lit(True).alias("found"),
    )
    tail_state = tails.select(
        "node", "tgt", F.lit(1).cast("long").alias("dist"), F.lit(False).alias("done"), F.lit(True).alias("found")
    )
    resolved = _resolve(entry.unionByName(tail_state))[0].join(cycle_nodes.select("node"), "node", "left_anti")
    tail_result = resolved.join(
        cycle_nodes.select(F.col("node").alias("tgt"), "cycle_len", "cycle"), "tgt", "inner"
    ).select(
        "node",
        F.col("tgt").alias("root_id"),
        (F.col("dist") + F.col("cycle_len")).alias("hops"),
        F.lit(True).alias("root_found"),
        F.col("cycle").alias("thread"),
    )
    return cycle_result.unionByName(tail_result)


def thread_roots(messages: DataFrame, with_thread: bool = False) -> DataFrame:
    """Root of every message's reply chain, with hop count and whether the root exists.

    ``messages`` must hold one row per ``tweet_id`` (see :func:`dedupe_messages`).
    A parent id missing from the table becomes the root itself (``root_found``
    false); in a cycle the first id reached twice is the root.  ``with_thread``
    adds ``thread``, equal for all messages that replies connect: the root, or
    the smallest id of the cycle, whose messages have different roots.
    """
    edges = messages.select(
        F.col("tweet_id").alias("node"), F.col("in_response_to_tweet_id").alias("parent")
    )
    present = edges.select(F.col("node").alias("parent"), F.lit(True).alias("present"))
    start = edges.join(present, "parent", "left").select(
        "node",
        F.coalesce("parent", "node").alias("tgt"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("dist"),
        (F.col("parent").isNull() | F.col("present").isNull()).alias("done"),
        F.col("parent").isNull().alias("found"),
    )
    state, n_stuck = _resolve(start)
    finished = state.where(F.col("done")).select(
        "node",
        F.col("tgt").alias("root_id"),
        F.col("dist").alias("hops"),
        F.col("found").alias("root_found"),
        F.col("tgt").alias("thread"),
    )
    stuck = state.where(~F.col("done")).select("node")
    if n_stuck > 0:
        finished = finished.unionByName(_cycle_roots(stuck, n_stuck, edges))
    return finished.select(
        F.col("node").alias("tweet_id"),
        "root_id",
        F.col("hops").cast("long").alias("hops"),
        "root_found",
        *(["thread"] if with_thread else []),
    )


# --------------------------------------------------------------------------- cases


def brand_replies_with_roots(messages: DataFrame, roots: DataFrame, brand: str) -> DataFrame:
    """Brand replies whose walk (started at their parent) ends at an existing customer message.

    Columns: root_id, reply_pos, reply_text.
    """
    replies = messages.where(
        (F.col("author_id") == F.lit(brand)) & F.col("in_response_to_tweet_id").isNotNull()
    ).select(
        F.col("in_response_to_tweet_id").alias("parent"),
        F.col("row_pos").alias("reply_pos"),
        F.col("text").alias("reply_text"),
    )
    via_parent = replies.join(
        roots.select(F.col("tweet_id").alias("parent"), "root_id"), "parent", "inner"
    )
    customer_roots = messages.where(F.col("inbound")).select(F.col("tweet_id").alias("root_id"))
    return via_parent.join(customer_roots, "root_id", "left_semi").select("root_id", "reply_pos", "reply_text")


def assemble_cases(messages: DataFrame, replies: DataFrame, with_root_pos: bool = False) -> DataFrame:
    """Group qualifying replies by root (aggregate first, then attach the root) and clean.

    Keeps cases whose stripped customer text is longer than 10 characters and
    does not start with 'http'.
    """
    per_root = replies.groupBy("root_id").agg(
        F.min_by("reply_text", "reply_pos").alias("first_agent_reply"),
        F.array_sort(F.collect_list(F.struct("reply_pos", "reply_text"))).alias("rs"),
    )
    roots = messages.select(
        F.col("tweet_id").alias("root_id"),
        F.col("author_id").alias("customer_id"),
        F.col("text").alias("customer_text"),
        "created_at",
        F.col("row_pos").alias("root_pos"),
    )
    stripped = strip(F.col("customer_text"))
    cases = (
        per_root.join(roots, "root_id", "inner")
        .where(
            F.col("customer_text").isNotNull()
            & (F.length(stripped) > 10)
            & ~stripped.startswith("http")
        )
        .select(
            F.col("root_id").alias("case_id"),
            "customer_id",
            "customer_text",
            "created_at",
            "first_agent_reply",
            F.transform(
                F.filter("rs", lambda r: r["reply_text"].isNotNull()), lambda r: r["reply_text"]
            ).alias("agent_replies"),
            F.lit(True).alias("is_resolved"),
            "root_pos",
        )
    )
    return cases if with_root_pos else cases.drop("root_pos")


def _answered_roots(links: DataFrame) -> DataFrame:
    """Roots of the messages that were answered; no others lie on the way from a reply to its root."""
    answered = links.select(F.col("in_response_to_tweet_id").alias("tweet_id")).where(F.col("tweet_id").isNotNull()).distinct()
    return thread_roots(materialize(links.select("tweet_id", "in_response_to_tweet_id").join(answered, "tweet_id", "left_semi"), "answered"))


def reply_links(links: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """:func:`brand_replies_with_roots` without texts: ``root_id, root_pos, reply_id, reply_pos`` from :func:`message_links`."""
    roots = roots if roots is not None else _answered_roots(links)
    replies = links.where(F.col("own") & F.col("in_response_to_tweet_id").isNotNull()).select(
        F.col("in_response_to_tweet_id").alias("parent"), F.col("tweet_id").alias("reply_id"), F.col("row_pos").alias("reply_pos")
    )
    via_parent = replies.join(roots.select(F.col("tweet_id").alias("parent"), "root_id"), "parent").drop("parent")
    customer_roots = links.where(F.col("inbound")).select(F.col("tweet_id").alias("root_id"), F.col("row_pos").alias("root_pos"))
    return materialize(via_parent.join(customer_roots, "root_id"), "reply-links")


def cases_of_links(tweets: DataFrame, replies: DataFrame, with_root_pos: bool = False) -> DataFrame:
    """Cases from the stored :func:`reply_links`; only texts of their messages are moved."""
    answers = replies.select(F.col("reply_id").alias("tweet_id"), F.col("reply_pos").alias("latest"), "root_id")
    answers = latest_copies(tweets.where(F.col("in_response_to_tweet_id").isNotNull()).select("tweet_id", "row_pos", "text"), answers)
    asked = replies.select(F.col("root_id").alias("tweet_id"), F.col("root_pos").alias("latest")).distinct()
    asked = latest_copies(tweets.where(F.col("inbound")).select("tweet_id", "row_pos", "author_id", "text", "created_at"), asked)
    return assemble_cases(asked, answers.select("root_id", F.col("row_pos").alias("reply_pos"), F.col("text").alias("reply_text")), with_root_pos)


def build_cases(tweets: DataFrame, brand: str = DEFAULT_BRAND, with_root_pos: bool = False) -> DataFrame:
    """Resolved support cases of ``brand`` from the raw message table."""
    links = materialize(message_links(tweets, brand), "links")
    return cases_of_links(tweets, reply_links(links), with_root_pos)


def unresolved_cases(
    tweets: DataFrame,
    brand: str = DEFAULT_BRAND,
    handles: list[str] | None = None,
    links: DataFrame | None = None,
    replies: DataFrame | None = None,
) -> DataFrame:
    """Customer root messages that mention the brand and got no brand reply anywhere in their thread."""
    handles = handles or [f"@{brand}"]
    links = links if links is not None else materialize(message_links(tweets, brand), "links")
    replies = replies if replies is not None else reply_links(links)
    pattern = "(?iu)" + "|".join(literal_pattern(h) for h in handles)
    asks = F.col("inbound") & F.col("in_response_to_tweet_id").isNull()
    mentions = tweets.where(asks & F.coalesce(F.col("text").rlike(pattern), F.lit(False)))
    mentions = mentions.select("tweet_id", "row_pos", "author_id", "text", "created_at")
    candidates = latest_copies(mentions, links.where(asks).select("tweet_id", F.col("row_pos").alias("latest")))
    answered = replies.select(F.col("root_id").alias("tweet_id"))
    return candidates.join(answered, "tweet_id", "left_anti").select(
        F.col("tweet_id").alias("case_id"),
        F.col("author_id").alias("customer_id"),
        F.col("text").alias("customer_text"),
        "created_at",
        F.lit("").alias("first_agent_reply"),
        F.array().cast("array<string>").alias("agent_replies"),
        F.lit(False).alias("is_resolved"),
    )


def open_threads(tweets: DataFrame, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Threads that the brand has replied in and in which the customer wrote last: ``case_id`` and all customer texts, one per line."""
    messages = materialize(dedupe_messages(tweets), "messages")
    roots = materialize(thread_roots(messages), "roots")
    served = brand_replies_with_roots(messages, roots, brand).select("root_id").distinct()
    thread = messages.join(roots.select("tweet_id", "root_id"), "tweet_id").join(served, "root_id", "left_semi")
    texts = F.array_sort(F.collect_list(F.when(F.col("inbound") & F.col("text").isNotNull(), F.struct("tweet_id", "text"))))
    per_root = thread.groupBy("root_id").agg(F.max_by("inbound", "tweet_id").alias("open"), texts.alias("texts"))
    return per_root.where("open").select(F.col("root_id").alias("case_id"), F.array_join(F.col("texts.text"), "\n").alias("customer_text"))


def capped_cases(tweets: DataFrame, brand: str = DEFAULT_BRAND, max_resolved: int = 30000) -> DataFrame:
    """Cases built from the replies scanned before the ``max_resolved``-th distinct root appears.

    The cut-off is the first reply position of the ``max_resolved``-th root in
    first-seen order.  Roots are numbered by that order with distributed
    global positions (range partitioning plus per-partition offsets), so the
    cap can be any size without a single-task top-n; the cut-off is then
    applied as a plain filter.
    """
    from threadline.functions.ordering import global_positions

    links = materialize(message_links(tweets, brand), "links")
    replies = reply_links(links)
    first_seen = replies.groupBy("root_id").agg(F.min("reply_pos").alias("first_pos"))
    numbered = global_positions(first_seen, [F.col("first_pos"), F.col("root_id")], name="seen")
    cutoff = numbered.where(F.col("seen") == max_resolved - 1).agg(F.max("first_pos").alias("cutoff")).scalar()
    kept = replies.where(cutoff.isNull() | (F.col("reply_pos") <= cutoff))
    return cases_of_links(tweets, kept)


def corpus_manifest(
    tweets: DataFrame,
    brand: str = DEFAULT_BRAND,
    links: DataFrame | None = None,
    replies: DataFrame | None = None,
    cases: DataFrame | None = None,
) -> DataFrame:
    """One-row summary: raw rows, brand messages, resolved and unresolved case counts, sample text.

    ``links``, ``replies`` and ``cases`` (with ``root_pos``) are made from ``tweets`` unless they are at hand.
    """
    links = links if links is not None else materialize(message_links(tweets, brand), "links")
    replies = replies if replies is not None else reply_links(links)
    cases = cases if cases is not None else cases_of_links(tweets, replies, with_root_pos=True)
    unresolved = unresolved_cases(tweets, brand, links=links, replies=replies)
    tagged = (
        tweets.select(F.lit("raw").alias("kind"), F.lit(None).cast("long").alias("pos"), F.lit(None).cast("string").alias("txt"))
        .unionByName(
            links.where(F.col("own")).select(
                F.lit("brand").alias("kind"), F.lit(None).cast("long").alias("pos"), F.lit(None).cast("string").alias("txt")
            )
        )
        .unionByName(cases.select(F.lit("case").alias("kind"), F.col("root_pos").alias("pos"), F.col("customer_text").alias("txt")))
        .unionByName(unresolved.select(F.lit("open").alias("kind"), F.lit(None).cast("long").alias("pos"), F.lit(None).cast("string").alias("txt")))
    )
    return tagged.agg(
        F.count_if(F.col("kind") == "raw").cast("long").alias("raw_rows"),
        F.count_if(F.col("kind") == "brand").cast("long").alias("brand_outbound"),
        F.count_if(F.col("kind") == "case").cast("long").alias("resolved_cases"),
        F.count_if(F.col("kind") == "open").cast("long").alias("unresolved_cases"),
        F.min_by("txt", F.when(F.col("kind") == "case", F.col("pos"))).alias("sample_text"),
    )


# --------------------------------------------------------------------------- brand profiles


def brand_profile(tweets: DataFrame) -> DataFrame:
    """Per brand handle: outbound volume, linked replies, link rate and distinct customers reached."""
    messages = dedupe_messages(tweets)
    outbound = messages.where(~F.col("inbound"))
    volume = outbound.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("outbound"),
        F.count_if(F.col("in_response_to_tweet_id").isNotNull()).cast("long").alias("linked"),
    )
    brand_msgs = outbound.select(F.col("tweet_id").alias("parent"), F.col("author_id").alias("brand"))
    reached = (
        messages.where(F.col("inbound") & F.col("in_response_to_tweet_id").isNotNull())
        .select(F.col("in_response_to_tweet_id").alias("parent"), F.col("author_id").alias("customer"))
        .join(brand_msgs, "parent", "inner")
        .select(F.col("brand").alias("author_id"), "customer")
        .distinct()
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return volume.join(reached, "author_id", "left").select(
        "author_id",
        "outbound",
        "linked",
        (F.col("linked") / F.col("outbound")).cast("double").alias("link_rate"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
    )


def opening_phrases(tweets: DataFrame, brand: str = DEFAULT_BRAND, n: int = 3, k: int = 20) -> DataFrame:
    """The ``k`` most frequent first-``n``-word phrases of the brand's replies."""
    messages = dedupe_messages(tweets)
    words = whitespace_words(F.lower(strip_leading_mention(F.col("text"))))
    phrases = (
        messages.where((F.col("author_id") == F.lit(brand)) & F.col("text").isNotNull())
        .select(words.alias("w"))
        .where(F.size("w") >= n)
        .select(F.array_join(F.slice("w", 1, n), " ").alias("phrase"))
        .groupBy("phrase")
        .agg(F.count(F.lit(1)).alias("replies"))
    )
    top = phrases.orderBy(F.desc("replies"), F.asc("phrase")).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("replies"), F.asc("phrase"))
    return top.select(F.row_number().over(w).cast("int").alias("phrase_rank"), "phrase", "replies")


def brand_reach_approx(tweets: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Approximate distinct customers per brand handle (HyperLogLog++ sketch per handle).

    A customer writes to a handle by mentioning ``@handle`` (any case) or by
    replying to one of its messages.  Mentions are matched by extracting the
    word run after each ``@`` and joining its prefixes (up to the longest
    handle) with the lower-cased handles: no per-message scan over all handles.
    """
    messages = dedupe_messages(tweets)
    handles = messages.where(~F.col("inbound")).select("author_id").distinct()
    handle_keys = handles.select("author_id", F.lower("author_id").alias("key"))
    max_len = handles.agg(F.max(F.length("author_id")).alias("m")).first()["m"] or 1
    inbound = messages.where(F.col("inbound"))
    mention_runs = F.regexp_extract_all(F.lower(F.col("text")), F.lit("@(" + WORD_RUN + ")"), 1)
    mentions = (
        inbound.select("author_id", F.explode(F.coalesce(mention_runs, F.array().cast("array<string>"))).alias("run"))
        .select(
            "author_id",
            F.explode(
                F.transform(
                    F.sequence(F.lit(1), F.least(F.length("run"), F.lit(int(max_len)))),
                    lambda i: F.substring(F.col("run"), 1, i),
                )
            ).alias("key"),
        )
        .join(handle_keys.select(F.col("author_id").alias("handle"), "key"), "key", "inner")
        .select("handle", F.col("author_id").alias("customer"))
    )
    parent_authors = messages.where(~F.col("inbound")).select(
        F.col("tweet_id").alias("parent"), F.col("author_id").alias("handle")
    )
    replies = (
        inbound.where(F.col("in_response_to_tweet_id").isNotNull())
        .select(F.col("in_response_to_tweet_id").alias("parent"), F.col("author_id").alias("customer"))
        .join(parent_authors, "parent", "inner")
        .select("handle", "customer")
    )
    reach = (
        mentions.unionByName(replies)
        .groupBy("handle")
        .agg(F.approx_count_distinct("customer", rsd=relative_error).alias("approx_customers"))
    )
    return handles.join(reach.withColumnRenamed("handle", "author_id"), "author_id", "left").select(
        "author_id", F.coalesce("approx_customers", F.lit(0)).cast("long").alias("approx_customers")
    )


# --------------------------------------------------------------------------- text views


def normalize_text(tweets: DataFrame) -> DataFrame:
    """Per message: white-space-normalised text and its lower-case word tokens."""
    from threadline.functions.text import word_tokens

    return tweets.where(F.col("text").isNotNull()).select(
        "row_pos",
        normalize_ws(F.col("text")).alias("norm_text"),
        word_tokens(F.col("text")).alias("tokens"),
    ).withColumn("token_count", F.size("tokens").cast("int"))


def eval_eligibility(cases: DataFrame, min_length: int = 25, min_ascii: float = 0.85, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flag cases long enough, not a bare link and mostly ASCII; ``keep`` names columns of ``cases`` to take along."""
    from threadline.functions.text import ascii_ratio

    # As a generator, the clean text is made once per case.  A plain column would be copied into
    # each use below and into filters on the flag.
    clean = F.explode(F.array(normalize_ws(F.col("customer_text"))))
    return cases.select(
        "case_id",
        clean.alias("clean_text"),
        *keep,
    ).select(
        "case_id",
        "clean_text",
        *keep,
        ascii_ratio(F.col("clean_text")).alias("ascii_ratio"),
    ).withColumn(
        "eligible",
        F.coalesce(
            (F.length("clean_text") >= min_length)
            & ~F.col("clean_text").startswith("http")
            & (F.col("ascii_ratio") > min_ascii),
            F.lit(False),
        ),
    )


__all__ = [
    "CASE_COLUMNS",
    "WORD_CLASS",
    "assemble_cases",
    "brand_profile",
    "brand_reach_approx",
    "brand_replies_with_roots",
    "build_cases",
    "capped_cases",
    "corpus_manifest",
    "dedupe_messages",
    "eval_eligibility",
    "ingest_counts",
    "ingest_messages",
    "normalize_text",
    "open_threads",
    "opening_phrases",
    "repeat_contacts",
    "thread_roots",
    "unresolved_cases",
]


def repeat_contacts(tweets: DataFrame, days: float = 7) -> DataFrame:
    """Per brand how many answered threads the same customer followed with a new one within ``days``.

    A thread counts for a brand that replied in it if a customer began it at a readable time.
    """
    messages = materialize(dedupe_messages(tweets.withColumn("text", F.lit(None).cast("string"))), "message-times")
    replies = messages.where(~F.col("inbound") & F.col("in_response_to_tweet_id").isNotNull())
    replies = replies.select(F.col("author_id").alias("brand"), F.col("in_response_to_tweet_id").alias("parent"))
    parents = thread_roots(messages).select(F.col("tweet_id").alias("parent"), "root_id")
    start = F.unix_micros(parse_created_at(F.col("created_at"))).alias("start")
    starts = messages.where("inbound").select(F.col("tweet_id").alias("root_id"), F.col("author_id").alias("customer"), start)
    threads = replies.join(parents, "parent").select("brand", "root_id").distinct().join(starts.where("start is not null"), "root_id")
    # Threads of one customer with one brand; the next one that starts later is at the end of the ties.
    later = Window.partitionBy("brand", "customer").orderBy("start").rangeBetween(1, int(days * 86_400_000_000))
    marked = threads.withColumn("repeated", F.count(F.lit(1)).over(later) > 0)
    return marked.groupBy("brand").agg(
        F.count(F.lit(1)).alias("threads"), F.count_distinct("customer").alias("customers"), F.count_if("repeated").alias("repeated")
    ).withColumn("repeat_rate", F.col("repeated") / F.col("threads"))


def response_times(tweets: DataFrame, target: float = 3600) -> DataFrame:
    """Per brand the number of answered threads, the median wait for the first reply and the share within ``target`` seconds.

    A thread counts for a brand that replied in it if a customer began it.
    Replies and roots without a readable time, and negative waits, are left out.
    """
    messages = materialize(dedupe_messages(tweets.withColumn("text", F.lit(None).cast("string"))), "message-times")
    sent = parse_created_at(F.col("created_at"))
    replies = messages.where(~F.col("inbound") & F.col("in_response_to_tweet_id").isNotNull()).select(
        F.col("author_id").alias("brand"), F.col("in_response_to_tweet_id").alias("parent"), sent.alias("replied")
    )
    starts = messages.where(F.col("inbound")).select(F.col("tweet_id").alias("root_id"), sent.alias("asked"))
    parents = thread_roots(messages).select(F.col("tweet_id").alias("parent"), "root_id")
    first = replies.join(parents, "parent", "inner").groupBy("brand", "root_id").agg(F.min("replied").alias("replied"))
    waits = first.join(starts, "root_id", "inner").select(
        "brand", ((F.unix_micros("replied") - F.unix_micros("asked")) / 1_000_000).alias("wait")
    )
    return waits.where(F.col("wait") >= 0).groupBy("brand").agg(
        F.count(F.lit(1)).alias("answered"),
        F.median("wait").alias("median_wait_sec"),
        F.avg((F.col("wait") <= target).cast("double")).alias("within_target"),
    )
