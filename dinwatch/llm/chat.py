"""Convert conversations into training examples, one per assistant reply.

A turn is serialized as ``<turn>role<text>content</turn>`` followed by a newline. If a role or text
contains one of these three markers, it is escaped by inserting a backslash after the ``<``, even
if backslashes are already there. Escaping is reversible and leaves all other text unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.llm.columns import bind, make_struct, prefix_scan
from dinwatch.llm.joins import measured
from dinwatch.plans.numbering import with_row_numbers

BLOCK_TURNS = 128

_OPEN = "<turn>"
_BODY = "<text>"
_CLOSE = "</turn>\n"
_MARKER_TAIL = r"(\\*+(?:/?turn|text)>)"


def escape(text: Column) -> Column:
    """Escape any turn markers in the text."""
    return F.regexp_replace(text, "<" + _MARKER_TAIL, r"<\\$1")


def unescape(text: Column) -> Column:
    """Restore text escaped by ``escape``."""
    return F.regexp_replace(text, r"<\\" + _MARKER_TAIL, "<$1")


def expand_replies(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per reply from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example's ``text`` contains the first ``n_turns`` turns of its conversation. Only the last
    turn's content is trainable: the code points in ``[loss_start, loss_end)``. ``is_whole`` marks
    the example that contains every turn. Turns after the last reply have no training signal and are
    dropped, unless ``keep_unanswered`` is set, which adds one example with an empty loss span.

    Every row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then by
    role and text. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Long conversations are processed in parallel in blocks of ``BLOCK_TURNS``.
    """
    turn = make_struct(
        unnumbered=F.col("turn").isNull(),
        number=F.col("turn"),
        role=F.coalesce(F.col("role"), F.lit("")),
        text=F.coalesce(F.col("text"), F.lit("")),
    )
    blocks = _blocks(turns.select("conv_id", turn.alias("turn")), target_role)
    is_whole = F.col("is_last") & F.col("ends_block")
    loss_end = F.col("chars_before") + F.col("loss_end")
    return (
        blocks.select("*", F.inline("cuts"))
        .filter(F.col("is_reply") | (is_whole & F.lit(keep_unanswered)))
        .select(
            "conv_id",
            (F.col("turns_before") + F.col("n_turns")).alias("n_turns"),
            F.left(F.col("transcript"), loss_end + len(_CLOSE)).alias("text"),
            (F.col("chars_before") + F.col("loss_start")).alias("loss_start"),
            loss_end.alias("loss_end"),
            is_whole.alias("is_whole"),
        )
    )


def parse_turns(example: Column) -> Column:
    """Parse an example's text into the original ``role`` and ``text`` of each turn."""

    def parse_turn(serialized: Column) -> Column:
        inner = serialized.substr(F.lit(len(_OPEN) + 1), F.length(serialized))
        return make_struct(
            role=unescape(F.substring_index(inner, _BODY, 1)),
            text=unescape(F.substring_index(serialized, _BODY, -1)),
        )

    return F.transform(F.array_remove(F.split(example, _CLOSE), ""), parse_turn)


def trainable_text() -> Column:
    """Return the unescaped text in an example's loss span."""
    length = F.col("loss_end") - F.col("loss_start")
    return unescape(F.col("text").substr(F.col("loss_start") + 1, length))


def _blocks(turns: DataFrame, target_role: str) -> DataFrame:
    """Return each block's example boundaries (``cuts``), offsets and cumulative ``transcript``."""

    def aggregate_single_block(short_convs: DataFrame) -> DataFrame:
        offsets = {
            "turns_before": F.lit(0),
            "chars_before": F.lit(0),
            "is_last": F.lit(True),
        }
        return _aggregate_turns(short_convs, ["conv_id"], target_role).withColumns(
            offsets
        )

    turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids = measured(
        turn_counts.filter(F.col("count") > BLOCK_TURNS).select("long_id")
    )
    if long_ids.isEmpty():
        return aggregate_single_block(turns)
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    long_conv_blocks = _expand_multi_block(
        turns.join(long_ids, is_long, "left_semi"), target_role
    )
    return aggregate_single_block(
        turns.join(long_ids, is_long, "left_anti")
    ).unionByName(long_conv_blocks)


def _expand_multi_block(turns: DataFrame, target_role: str) -> DataFrame:
    """Serialize each block once and replicate its text to the conversation's later blocks.

    Blocks are assigned by rank because turn numbers may be null, sparse or all the same.
    """
    ranked = with_row_numbers(turns, ["conv_id", "turn"], "rank")
    ranked = ranked.withColumn("block", F.floor(F.col("rank") / BLOCK_TURNS))
    last_blocks = ranked.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.max("block").alias("last")
    )
    is_earlier = F.col("block") < F.col("reply_block")
    texts = F.sort_array(F.collect_list(F.struct("block", "transcript")))["transcript"]
    n_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sum_earlier_blocks(size: Column) -> Column:
        return F.sum(F.when(is_earlier, size).otherwise(0)).cast("int")

    # An explicit partition count stops AQE from coalescing blocks that are small until exploded.
    return (
        _aggregate_turns(
            ranked.repartition(n_partitions, "conv_id", "block"),
            ["conv_id", "block"],
            target_role,
        )
        .join(measured(last_blocks), F.col("conv_id").eqNullSafe(F.col("long_id")))
        .withColumn("size", F.size("cuts"))
        .withColumn("reply_block", F.explode(F.sequence("block", "last")))
        .withColumn("cuts", F.when(~is_earlier, F.col("cuts")))
        .repartition(n_partitions, "conv_id", "reply_block")
        .groupBy("conv_id", "reply_block")
        .agg(
            F.array_join(texts, "").alias("transcript"),
            F.first("cuts", ignorenulls=True).alias("cuts"),
            sum_earlier_blocks(F.col("size")).alias("turns_before"),
            sum_earlier_blocks(F.length("transcript")).alias("chars_before"),
            F.bool_or(F.col("block") == F.col("last")).alias("is_last"),
        )
        .drop("reply_block")
    )


def _aggregate_turns(turns: DataFrame, keys: list[str], target_role: str) -> DataFrame:
    """Aggregate each group of turns into a ``transcript`` and its example boundaries (``cuts``)."""
    groups = turns.groupBy(*keys).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    serialized = groups.select(
        *keys,
        F.transform("turns", lambda t: _serialize_turn(t, target_role)).alias("turns"),
    )
    turn_texts = F.transform(
        "turns", lambda t: F.concat(t["head"], t["body"], F.lit(_CLOSE))
    )
    return serialized.select(
        *keys,
        F.array_join(turn_texts, "").alias("transcript"),
        _example_boundaries(F.col("turns")).alias("cuts"),
    )


def _serialize_turn(turn: Column, target_role: str) -> Column:
    return make_struct(
        head=F.concat(F.lit(_OPEN), escape(turn["role"]), F.lit(_BODY)),
        body=escape(turn["text"]),
        is_reply=turn["role"] == target_role,
    )


def _example_boundaries(turns: Column) -> Column:
    """Compute the block-relative boundaries of the example that would end at each turn."""

    def build_boundaries(bound_turns: Column) -> Column:
        def build_boundary(end: Column, i: Column) -> Column:
            loss_length = F.when(
                bound_turns[i]["is_reply"], F.length(bound_turns[i]["body"])
            ).otherwise(0)
            return make_struct(
                n_turns=(i + 1).cast("long"),
                loss_start=end - len(_CLOSE) - loss_length,
                loss_end=end - len(_CLOSE),
                is_reply=bound_turns[i]["is_reply"],
                ends_block=i + 1 == F.size(bound_turns),
            )

        lengths = F.transform(
            bound_turns,
            lambda t: F.length(t["head"]) + F.length(t["body"]) + len(_CLOSE),
        )
        return F.transform(prefix_scan(lengths), build_boundary)

    return bind(turns, build_boundaries)
