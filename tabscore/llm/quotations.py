"""Reconstruct conversation threads from quoted text, using built-in Spark functions.

Mail archives and forums often lose their reply headers, but replies still quote their parents.
Each message is parsed into quote levels, and its passages are normalised and hashed. A level's
source is the earlier message whose unquoted text matches most of it. One likely source is scored
first, and alternatives are considered only if they could outrank it, so a signature that appears in
a third of the messages generates no candidate pairs. Matching shuffles hashes rather than text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from tabscore.cluster import checkpoint
from tabscore.llm.expressions import let, null_to_empty, index_array
from tabscore.llm.threads import add_preceding_max, compute_reply_order
from tabscore.operators.ordering import RANGE_COLUMN, with_range_ids
from tabscore.operators.skew import salted_join

QUOTE_PREFIX_PATTERN = r"^[ \t]*+>[ \t>]*+"
# Attribution lines that mail clients insert before a quote, in English, French, German and Spanish.
ATTRIBUTION_PATTERN = (
    r"(?iuU)\b(?:wrote|writes|a écrit|schrieb\b.{0,120}|escribió)\s*+:\s*+$"
)

_SENT_ORDER = ["sent_at", "message_id"]
_QUOTE_LEVEL_KEY = ["message_id", "depth"]


def parse_lines(text: Column) -> Column:
    """Parse text into ``(depth, body)`` lines, where depth is the number of leading ``>`` markers.

    Attribution lines such as "Kim wrote:" are dropped if a more deeply quoted line follows, either
    directly or after one blank line.
    """

    def parse_line(line: Column) -> Column:
        prefix = regexp_extract(line, QUOTE_PREFIX_PATTERN, 0)
        body = regexp_replace(line, QUOTE_PREFIX_PATTERN, "")
        return struct(regexp_count(prefix, lit(">")).alias("depth"), body.alias("body"))

    def drop_attributions(lines: Column) -> Column:
        def should_keep(line: Column, idx: Column) -> Column:
            next_line = get(lines, idx + 1)
            after_next = get(lines, idx + 2)
            next_depth = when(_is_blank(next_line), after_next["depth"]).otherwise(
                next_line["depth"]
            )
            return ~(
                (next_depth > line["depth"]) & line["body"].rlike(ATTRIBUTION_PATTERN)
            ).eqNullSafe(True)

        return F.filter(lines, should_keep)

    return let(transform(split(text, r"\r?\n"), parse_line), drop_attributions)


def extract_unquoted_text(lines: Column) -> Column:
    """Join the unquoted lines, dropping any blank line that directly follows a quote."""

    def should_keep(line: Column, idx: Column) -> Column:
        follows_quote = coalesce(get(lines, idx - 1)["depth"], lit(0)) > 0
        return (line["depth"] == 0) & ~(follows_quote & _is_blank(line))

    return btrim(array_join(F.filter(lines, should_keep)["body"], "\n"), lit("\n"))


def hash_passages(lines: Column) -> Column:
    """Hash a message's lines and sentences into distinct ``(depth, passage, size)`` structs.

    Text is normalised to lower-case letters and digits. Sentences are split from whole paragraphs,
    so they still match if the mail client rewrapped the quoted lines.
    """

    def is_paragraph_start(idx: Column) -> Column:
        prev_line = get(lines, idx - 1)
        return (
            (idx == 0)
            | (prev_line["depth"] != lines[idx]["depth"])
            | _is_blank(prev_line)
        )

    def hash_text(normalized: Column, depth: Column) -> Column:
        paragraph_lines = split(replace(normalized, lit(".")), "\n")
        sentences = split(replace(normalized, lit("\n")), r"\.")
        return transform(
            array_remove(concat(paragraph_lines, sentences), ""),
            lambda text: struct(
                depth.alias("depth"),
                xxhash64(text).alias("passage"),
                length(text).alias("size"),
            ),
        )

    def hash_paragraphs(starts: Column) -> Column:
        def hash_paragraph(start: Column, idx: Column) -> Column:
            end = coalesce(get(starts, idx + 1), F.size(lines))
            paragraph = array_join(F.slice(lines, start + 1, end - start)["body"], "\n")
            return let(
                _normalize_text(paragraph),
                lambda text: hash_text(text, lines[start]["depth"]),
            )

        return array_distinct(flatten(transform(starts, hash_paragraph)))

    return let(
        F.filter(index_array(F.size(lines)), is_paragraph_start), hash_paragraphs
    )


def _normalize_text(text: Column) -> Column:
    """Reduce text to lower-case letters, digits and newlines, with ``.`` as sentence delimiter."""
    for old, new in {" ": "", ",": "", "!": ".", "?": "."}.items():
        text = replace(text, lit(old), lit(new))
    return lower(regexp_replace(text, r"[^a-z.\n\p{L}\p{N}]++", ""))


def _is_blank(line: Column) -> Column:
    return ~line["body"].rlike(r"\S")


def _find_parent_messages(messages: DataFrame, min_match_chars: int) -> DataFrame:
    """Return ``(message_id, parent_id, quote_depth)`` for messages whose quotes match a source.

    The parent is the source at the shallowest quote level, with ties broken by most matched
    characters and then by recency. A source must match at least ``min_match_chars`` characters, or
    the whole level if it is shorter.
    """
    passages = messages.select(*_SENT_ORDER, RANGE_COLUMN, "scope", inline("passages"))
    scoped = passages.withColumn("passage", xxhash64("scope", "passage")).drop("scope")
    unquoted = scoped.filter(col("depth") == 0).select(
        "passage", RANGE_COLUMN, struct(*_SENT_ORDER).alias("source")
    )
    required_chars = least("level_size", lit(min_match_chars))
    # Once a level is guaranteed to have a source, all deeper levels can be pruned.
    guaranteed_depth = F.min(when(col("size") >= required_chars, col("depth")))
    level_window = Window.partitionBy(*_QUOTE_LEVEL_KEY)
    quoted = checkpoint(
        _attach_latest_source(scoped, "passage", "latest")
        .withColumn(
            "sure_depth", guaranteed_depth.over(Window.partitionBy("message_id"))
        )
        .filter(col("depth") <= coalesce("sure_depth", "depth"))
        .withColumns(
            {
                "source": F.min("latest").over(level_window),
                "known": F.sum("size").over(level_window),
            }
        )
        .drop("sure_depth")
    )
    matches = _score_initial_sources(quoted, unquoted)
    partial_matches = matches.filter(col("matched") < col("known")).select(
        *_QUOTE_LEVEL_KEY, "matched"
    )
    if not partial_matches.isEmpty():
        alternatives = _score_alternative_sources(
            checkpoint(quoted.join(partial_matches, _QUOTE_LEVEL_KEY)),
            unquoted,
            required_chars,
        )
        matches = matches.unionByName(alternatives, allowMissingColumns=True)
    best_match = F.max(struct(-col("depth"), "matched", "source", "depth"))
    return (
        matches.filter(col("matched") >= required_chars)
        .groupBy("message_id")
        .agg(
            best_match["source"]["message_id"].alias("parent_id"),
            best_match["depth"].alias("quote_depth"),
        )
    )


def _attach_latest_source(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return quoted rows whose ``key`` appears unquoted in an earlier message.

    The latest such message is added as ``output_col``.
    """
    source = when(col("depth") == 0, struct(*_SENT_ORDER))
    # Sort quoted rows first within each message so that a message cannot match itself.
    with_source = add_preceding_max(
        df, [key], [*_SENT_ORDER, -col("depth")], source, output_col
    )
    return with_source.filter((col("depth") > 0) & col(output_col).isNotNull())


def _score_initial_sources(quoted: DataFrame, unquoted: DataFrame) -> DataFrame:
    """Count how many of each level's ``known`` characters its initial ``source`` matches.

    The initial source is the earliest of the passages' ``latest`` sources. No later message
    contains all the passages, so a full match resolves the level. The result is checkpointed, with
    the count in ``matched``.
    """
    is_latest = col("latest") == col("source")
    non_latest_matches = salted_join(
        quoted.filter(~is_latest),
        unquoted.drop(RANGE_COLUMN),
        ["source", "passage"],
        "message_id",
    )
    return checkpoint(
        quoted.filter(is_latest)
        .unionByName(non_latest_matches)
        .groupBy(*_QUOTE_LEVEL_KEY, "level_size", "known", "source")
        .agg(F.sum("size").alias("matched"))
    )


def _score_alternative_sources(
    quoted: DataFrame, unquoted: DataFrame, required_chars: Column
) -> DataFrame:
    """Compute exact scores for alternative sources of partially matched levels.

    If any source outranks the initial match, the result includes the best one.

    Messages containing the same subset of the quoted passages share a ``kind`` and are scored once.
    Candidates are pruned by prefix filtering: a source's score is bounded by ``reach``, the total
    size of its rarest passage and all more frequent ones. A passage generates candidates only if
    that bound could win. The remaining passages are only looked up for those candidates.
    """
    source_passages = salted_join(
        unquoted, quoted.select("passage").distinct(), ["passage"], "source"
    )
    sources = checkpoint(
        source_passages.groupBy("source", RANGE_COLUMN)
        .agg(sort_array(collect_list("passage")).alias("passages"))
        .withColumn("kind", xxhash64("passages"))
    )
    inverted_index = checkpoint(
        sources.select("kind", explode("passages").alias("passage")).distinct()
    )
    frequency_window = Window.partitionBy(*_QUOTE_LEVEL_KEY).orderBy(
        desc("count"), "passage"
    )
    could_outrank = struct("reach", "latest") > struct(
        col("matched").alias("reach"), col("source").alias("latest")
    )
    ranked = checkpoint(
        salted_join(
            quoted, inverted_index.groupBy("passage").count(), ["passage"], "message_id"
        )
        .withColumn("reach", F.sum("size").over(frequency_window))
        .withColumn("could_win", could_outrank & (col("reach") >= required_chars))
        .select(
            *_QUOTE_LEVEL_KEY,
            "sent_at",
            RANGE_COLUMN,
            "level_size",
            "passage",
            "size",
            "could_win",
        )
    )
    candidates = checkpoint(
        salted_join(
            ranked.filter("could_win"), inverted_index, ["passage"], "message_id"
        )
    )
    remaining = ranked.filter(~col("could_win")).join(
        candidates.select(*_QUOTE_LEVEL_KEY, "kind").distinct(), _QUOTE_LEVEL_KEY
    )
    scored = checkpoint(
        candidates.unionByName(
            salted_join(remaining, inverted_index, ["kind", "passage"], "message_id")
        )
        .groupBy(*_QUOTE_LEVEL_KEY, "sent_at", RANGE_COLUMN, "level_size", "kind")
        .agg(F.sum("size").alias("matched"))
    )
    source_messages = sources.select(
        "kind", RANGE_COLUMN, "source.*", lit(0).alias("depth")
    )
    return _attach_latest_source(
        scored.unionByName(source_messages, allowMissingColumns=True), "kind", "source"
    )


def _with_level_sizes(lines: Column) -> Column:
    """Apply ``hash_passages`` and add ``level_size``, the total passage size at each depth."""

    def add_level_size(level: Column) -> Column:
        total = aggregate(level["size"], lit(0), lambda acc, size: acc + size)
        return let(
            total,
            lambda size: transform(level, lambda p: p.withField("level_size", size)),
        )

    def annotate_levels(passages: Column) -> Column:
        def annotate_level(depth: Column) -> Column:
            return let(
                F.filter(passages, lambda passage: passage["depth"] == depth),
                add_level_size,
            )

        return flatten(transform(array_distinct(passages["depth"]), annotate_level))

    return let(hash_passages(lines), annotate_levels)


def build_conversations(
    messages: DataFrame, scope: str | None = None, min_match_chars: int = 20
) -> DataFrame:
    """Thread ``(message_id, sent_at, role, text)`` rows into conversations and strip quoted text.

    Returns one row per message: ``conversation_id`` (the thread's root message), ``position`` in
    reply order, ``reply_depth``, ``message_id``, ``parent_id``, ``quote_depth`` (greater than 1 if
    the directly quoted message is missing), ``role`` and the unquoted ``text``. Replies follow
    their parent in chronological order. If ``scope`` names a column, such as a mailing list, only
    messages with the same value are linked.

    ``sent_at`` is a timestamp or an integer; nulls sort first, and ties are broken by id. A message
    with no matching quote starts a new conversation. Null text is treated as empty, and texts are
    never truncated. Rows are deduplicated by id, keeping the earliest. Rows with a null id are
    dropped because they cannot be referenced. Extra columns are ignored, and empty input produces
    an empty result.
    """
    sent_at = col("sent_at")
    if dict(messages.dtypes)["sent_at"].startswith("timestamp"):
        sent_at = unix_micros(sent_at.cast("timestamp"))
    message = let(
        parse_lines(null_to_empty("text")),
        lambda lines: struct(
            coalesce(sent_at.cast("long"), lit(-(2**62))).alias("sent_at"),
            extract_unquoted_text(lines).alias("text"),
            col("role").alias("role"),
            xxhash64(scope or lit(0)).alias("scope"),
            _with_level_sizes(lines).alias("passages"),
        ),
    )
    deduplicated = checkpoint(
        messages.filter(col("message_id").isNotNull())
        .select("message_id", message.alias("message"))
        .groupBy("message_id")
        .agg(F.min("message").alias("message"))
        .select("message_id", "message.*")
    )
    with_ranges = with_range_ids(deduplicated, _SENT_ORDER)
    parents = _find_parent_messages(with_ranges, min_match_chars)
    replies = checkpoint(
        with_ranges.select(*_SENT_ORDER, RANGE_COLUMN).join(
            parents, "message_id", "left"
        )
    )
    return (
        compute_reply_order(replies, _SENT_ORDER)
        .join(replies.select("message_id", "parent_id", "quote_depth"), "message_id")
        .join(deduplicated.select("message_id", "role", "text"), "message_id")
        .select(
            "conversation_id",
            "position",
            "reply_depth",
            "message_id",
            "parent_id",
            "quote_depth",
            "role",
            "text",
        )
    )
