"""Rebuilding conversations from messages that quote each other, with built-in functions only.

A line's quote level is the number of its leading ``>`` marks. Each level of a message is cut into
passages: its sentences and its whole text, reduced to lower-case letters and digits and hashed, so
that wrapping and trimming do no harm. A quoted passage votes, with its length, for the latest earlier
message that said it unquoted. That is an as-of join in range-sorted slices, so a passage that everyone
repeats costs no more than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
)

from evenkeel.functions.expressions import column, is_true, let, named_struct
from evenkeel.operators.frames import with_columns_no_pushdown
from evenkeel.operators.graph import compute_chain_depths
from evenkeel.operators.running import add_preceding_max, add_row_numbers
from evenkeel.session import materialize

# How mail programs introduce a quotation in English, German, French and Spanish.
ATTRIBUTION = r"(?iu)(wrote|writes|schrieb[^:]{0,200}|a écrit|escribió)\s?:\s*$"

# The markup of one turn, for its role and its text.
TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"


def link_replies(
    messages: DataFrame,
    *,
    min_quoted_share: float = 0.5,
    id_column: str = "message_id",
    time_column: str = "sent_at",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Per message: thread_id, position, message_id, parent_id, depth, role, and its text without quotations.

    The parent is the message that wins the shallowest quote level with at least ``min_quoted_share`` of it,
    so a reply to a lost message hangs on that one's parent; of equal winners the latest counts. A thread
    has the id of its first message, and positions from 1 in order of time and id, replies after parents.

    Repeated rows are one message; rows that only share an id are several. A null time or id sorts first.
    A null text is empty. A message that quotes nothing known starts a thread. Other columns are ignored.
    """
    sent_at = column(time_column)
    role = column(role_column).cast("string")
    text = coalesce(column(text_column).cast("string"), lit(""))
    node = named_struct(
        sent_at=sent_at, id=column(id_column), content=xxhash64(role, text)
    )
    parsed = with_columns_no_pushdown(
        messages.select(node, role, text).toDF("node", "role", "text"),
        lines=_parse_lines(col("text")),
    )
    parsed = parsed.withColumns(
        {
            "text": _extract_unquoted_text(col("lines")),
            "levels": _hash_passages_by_level(col("lines")),
        }
    ).drop("lines")
    parsed = materialize(parsed.dropDuplicates(["node"]), "messages")

    links = materialize(
        parsed.select("node").join(
            _resolve_parents(parsed, min_quoted_share), "node", "left"
        ),
        "links",
    )
    placed = compute_chain_depths(links, []).join(links, "node")
    placed = materialize(
        placed.selectExpr(
            "root.id AS thread_id", "node", "parent.id AS parent_id", "depth"
        )
    )
    numbered = add_row_numbers(placed, ["thread_id"], ["node"], "position").join(
        parsed, "node"
    )
    return numbered.selectExpr(
        "thread_id",
        "position",
        "node.id AS message_id",
        "parent_id",
        "depth",
        "role",
        "text",
    )


def format_conversations(
    turns: DataFrame, turn_format: str = TURN_FORMAT, turns_per_part: int = 64
) -> DataFrame:
    """The result of ``link_replies`` as thread_id, part, n_turns, message_ids, parent_ids and transcript.

    A long thread goes on in further parts, numbered from 0, so no turn is lost and no row outgrows
    ``turns_per_part`` messages. A null role is written as ``user``.
    """
    markup = format_string(turn_format, coalesce("role", lit("user")), "text").alias(
        "markup"
    )
    parts = turns.groupBy(
        "thread_id", expr(f"(position - 1) div {turns_per_part}").alias("part")
    )
    in_order = sort_array(
        collect_list(struct("position", "message_id", "parent_id", markup))
    )
    return parts.agg(in_order.alias("turns")).select(
        "thread_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        col("turns.message_id").alias("message_ids"),
        col("turns.parent_id").alias("parent_ids"),
        concat_ws("", "turns.markup").alias("transcript"),
    )


def _parse_lines(text: Column) -> Column:
    """The ``level`` and ``content`` of each line that is not an attribution."""

    def parse(line: Column) -> Column:
        def split(marks: Column) -> Column:
            level = length(marks) - length(replace(marks, lit(">")))
            return named_struct(level=level, content=substr(line, length(marks) + 1))

        return let(regexp_extract(line, r"^[ \t>]*> ?", 0), split)

    def without_attributions(lines: Column) -> Column:
        def stays(line: Column, place: Column) -> Column:
            following = get(lines, place + 1)
            second = get(lines, place + 2)
            quoted = greatest(
                following["level"],
                when(trim(following["content"]) == "", second["level"]),
            )
            return ~is_true(
                (quoted > line["level"]) & line["content"].rlike(ATTRIBUTION)
            )

        return F.filter(lines, stays)

    return let(transform(F.split(text, r"\r\n?|\n"), parse), without_attributions)


def _extract_unquoted_text(lines: Column) -> Column:
    own = array_join(F.filter(lines, lambda line: line["level"] == 0)["content"], "\n")
    return btrim(regexp_replace(own, r"\n{3,}", "\n\n"), lit(" \t\n"))


def _hash_passages_by_level(lines: Column) -> Column:
    """For each quote level its ``passages`` as hash and length; the first one is the level's whole text."""

    def passages(sentences: Column) -> Column:
        texts = array_remove(
            array_distinct(array_prepend(sentences, concat_ws("", sentences))), ""
        )
        return transform(
            texts,
            lambda text: named_struct(passage=xxhash64(text), length=length(text)),
        )

    def describe(level: Column) -> Column:
        text = array_join(
            transform(
                lines, lambda line: when(line["level"] == level, line["content"])
            ),
            "\n",
            "",
        )
        marked = regexp_replace(lower(text), r"[.!?](?=\s)|\n[ \t]*\n", "\f")
        sentences = F.split(regexp_replace(marked, r"[^\p{L}\p{N}\f]+", ""), "\f")
        return named_struct(level=level, passages=let(sentences, passages))

    return transform(array_distinct(lines["level"]), describe)


def _resolve_parents(parsed: DataFrame, min_quoted_share: float) -> DataFrame:
    levels = parsed.select("node", inline("levels"))
    whole = get("passages", 0)["length"].alias("whole")
    passages = levels.select(
        "node", "level", (col("level") == 0).alias("is_own"), whole, inline("passages")
    )
    # A message's quotations sort before its own words, so that it cannot answer itself.
    traced = add_preceding_max(
        passages,
        ["passage"],
        ["node", "is_own"],
        {"parent": when(col("is_own"), col("node"))},
    )
    votes = traced.filter("level > 0 AND parent IS NOT NULL").groupBy(
        "node", "level", "parent"
    )
    votes = votes.agg((F.sum("length") / F.max("whole")).alias("share")).filter(
        col("share") >= min_quoted_share
    )
    return votes.groupBy("node").agg(
        F.max(struct(-col("level"), "share", "parent"))["parent"].alias("parent")
    )
