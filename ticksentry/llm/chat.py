r"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions.

Consecutive turns with the same role are merged under one header::

    ### user: Hello<next>Anyone there?</turn>
    ### assistant: Yes.</turn>

A delimiter inside a text is escaped by inserting a backslash before its last character (``</turn\>``), in addition to
any backslashes already there. This prevents turn injection, leaves all other text unchanged, and lets the turns
round-trip exactly.

A conversation is formatted in *pieces* of consecutive turns, so a very large one is distributed across tasks and never
held in one row. Nearly all conversations fit in a single piece; otherwise, concatenating the pieces gives the full text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksentry.operators.frames import union_by_name
from ticksentry.operators.joins import lookup_join
from ticksentry.workspace import materialize

# Chat template delimiters.
HEADER, ROLE_END, NEXT, END = "### ", ": ", "<next>", "</turn>"
_TEXT_DELIMITERS = (HEADER, NEXT, END)
_ROLE_DELIMITERS = (*_TEXT_DELIMITERS, ROLE_END)
_MAX_LONG = (1 << 63) - 1


def _escape(text: Column, delimiters: tuple[str, ...]) -> Column:
    pattern = "|".join(
        rf"\Q{delimiter[:-1]}\E(?=\\*+\Q{delimiter[-1]}\E)" for delimiter in delimiters
    )
    return F.regexp_replace(text, pattern, r"$0\\")


def _unescape(text: Column, delimiters: tuple[str, ...]) -> Column:
    pattern = "|".join(
        rf"(?<=\Q{delimiter[:-1]}\E\\)(?=\\*+\Q{delimiter[-1]}\E)"
        for delimiter in delimiters
    )
    return F.regexp_replace(text, rf"\\(?:{pattern})", "")


def _merge_same_role_turns(turns: Column) -> Column:
    """Merge sorted turns into blocks, each holding a role and the escaped texts of its consecutive turns."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        text = _escape(turn["text"], _TEXT_DELIMITERS)
        is_same_role = last_block["role"] == turn["role"]
        texts = F.when(
            is_same_role, F.array_append(last_block["texts"], text)
        ).otherwise(F.array(text))
        previous_blocks = F.when(
            is_same_role, F.slice(blocks, 1, F.size(blocks) - 1)
        ).otherwise(blocks)
        return F.array_append(
            previous_blocks, F.struct(turn["role"].alias("role"), texts.alias("texts"))
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        merge_turn,
    )


def _build_fragments(
    blocks: Column, is_continuation: Column, is_unfinished: Column, loss_role: str
) -> Column:
    """Build the ordered text fragments of a piece, each flagged with whether the loss mask covers it."""

    def make_fragment(text: Column, in_loss_mask: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(in_loss_mask).alias("loss"))

    def format_block(block: Column, block_index: Column) -> Column:
        header = F.concat(
            F.lit(HEADER), _escape(block["role"], _ROLE_DELIMITERS), F.lit(ROLE_END)
        )

        def format_turn(text: Column, turn_index: Column) -> Column:
            prefix = F.when(
                (turn_index > 0) | (is_continuation & (block_index == 0)), NEXT
            ).otherwise(header)
            return F.array(
                make_fragment(prefix), make_fragment(text, block["role"] == loss_role)
            )

        suffix = F.when(
            is_unfinished & (block_index == F.size(blocks) - 1), ""
        ).otherwise(f"{END}\n")
        return F.array_append(
            F.flatten(F.transform(block["texts"], format_turn)), make_fragment(suffix)
        )

    return F.flatten(F.transform(blocks, format_block))


def _loss_spans(fragments: Column) -> Column:
    def accumulate_spans(acc: Column, fragment: Column) -> Column:
        length = F.length(fragment["text"])
        span = F.struct(acc["at"].alias("start"), length.alias("length"))
        spans = F.when(fragment["loss"], F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct((acc["at"] + length).alias("at"), spans.alias("spans"))

    initial_value = F.struct(
        F.lit(0).alias("at"),
        F.array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    return F.aggregate(
        fragments, initial_value, accumulate_spans, lambda acc: acc["spans"]
    )


def _tiebreaker() -> Column:
    """Return the sort key for texts with the same turn number and role: empty text first, then by hash."""
    return (
        F.when(F.col("text") == "", -_MAX_LONG)
        .otherwise(F.xxhash64("text"))
        .alias("tie")
    )


def _split_skewed_keys(df: DataFrame, piece_turns: int) -> DataFrame:
    """Split each ``key`` that is skewed by duplicate turn numbers into finer keys, preserving row order."""
    hash_bits = F.ceil(F.log2(F.col("count") / piece_turns)).cast("int")
    subkeys = {
        "speaker": F.struct("turn", "role"),
        "hash_range": F.call_function("shiftright", _tiebreaker(), 64 - hash_bits),
        "hash": _tiebreaker(),
        "copy": F.floor(F.monotonically_increasing_id() / piece_turns),
    }
    unskewed_dfs = []
    for name, subkey in subkeys.items():
        skewed_keys_df = materialize(
            df.groupBy("key").count().filter(F.col("count") > 2 * piece_turns)
        )
        if skewed_keys_df.isEmpty():
            break
        joined_df = lookup_join(
            df, skewed_keys_df, ["key"], salt_by=[F.spark_partition_id()], how="left"
        )
        unskewed_dfs.append(joined_df.filter(F.isnull("count")).drop("count"))
        rekeyed_df = joined_df.filter(F.isnotnull("count")).withColumn(
            "key", F.col("key").withField(name, subkey)
        )
        df = materialize(rekeyed_df.drop("count"))
        null_subkey = F.lit(None).cast(df.schema["key"].dataType[name].dataType)
        unskewed_dfs = [
            part_df.withColumn("key", F.col("key").withField(name, null_subkey))
            for part_df in unskewed_dfs
        ]
    return union_by_name(df, *unskewed_dfs)


def format_chats(
    turns: DataFrame, loss_role: str = "assistant", piece_turns: int = 256
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text, shuffling the texts once.

    Each output row has ``conv_id``, a zero-based ``piece`` index out of ``n_pieces``, the ``formatted`` text, and
    ``loss_spans``: the zero-based start and length, in code points, of each ``loss_role`` text. ``carried_role`` is set
    when the piece continues under a header from the previous piece. A piece covers ``piece_turns`` turn numbers and is
    split further if it has more than twice that many rows.

    A null text or role is treated as empty. Null turn numbers sort last. Rows with duplicate turn numbers are all kept,
    ordered by role and then by text hash, with empty text first. Rows with a null ``conv_id`` form one
    conversation. Empty input gives an empty result, and other columns are ignored.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_LONG))
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    # Null struct fields compare equal, so this join key also matches rows with a null conv_id.
    key = F.struct(
        "conv_id",
        F.call_function("div", turn_number, F.lit(piece_turns)).alias("stretch"),
    ).alias("key")
    keyed_df = _split_skewed_keys(
        turns.select(key, turn_number.alias("turn"), role, text), piece_turns
    )

    turn_and_role = F.struct("turn", "role")
    conv_window = Window.partitionBy("key.conv_id")
    ordered_window = conv_window.orderBy("key")
    boundary_roles_df = keyed_df.groupBy("key").agg(
        F.min(turn_and_role)["role"].alias("opens"),
        F.max(turn_and_role)["role"].alias("closes"),
    )
    piece_metadata_df = boundary_roles_df.select(
        "key",
        (F.row_number().over(ordered_window) - 1).alias("piece"),
        F.count("*").over(conv_window).alias("n_pieces"),
        F.when(
            F.lag("closes").over(ordered_window) == F.col("opens"), F.col("opens")
        ).alias("carried_role"),
        F.lead("opens")
        .over(ordered_window)
        .eqNullSafe(F.col("closes"))
        .alias("unfinished"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "role", _tiebreaker(), "text"))
    )
    blocks_df = (
        keyed_df.repartition("key")
        .groupBy("key")
        .agg(_merge_same_role_turns(sorted_turns).alias("blocks"))
    )
    fragments = _build_fragments(
        F.col("blocks"), F.isnotnull("carried_role"), F.col("unfinished"), loss_role
    )
    pieces_df = blocks_df.join(piece_metadata_df, "key").withColumn(
        "fragments", fragments
    )
    formatted = F.array_join("fragments.text", "")
    spans = _loss_spans(F.col("fragments"))
    return pieces_df.select(
        "key.conv_id",
        "piece",
        "n_pieces",
        "carried_role",
        formatted.alias("formatted"),
        spans.alias("loss_spans"),
    )


def parse_turns() -> Column:
    """Parse the text of a formatted piece into ``(role, text)`` turns."""

    def parse_block(block: Column) -> Column:
        is_continuation = block.startswith(NEXT)
        role_end = F.locate(ROLE_END, block, len(HEADER) + 1)
        header_role = _unescape(
            F.substring(block, len(HEADER) + 1, role_end - len(HEADER) - 1),
            _ROLE_DELIMITERS,
        )
        role = (
            F.when(is_continuation, F.col("carried_role"))
            .otherwise(header_role)
            .alias("role")
        )
        body = F.substr(
            block,
            F.when(is_continuation, len(NEXT) + 1).otherwise(role_end + len(ROLE_END)),
        )
        return F.transform(
            F.split(body, NEXT),
            lambda text: F.struct(
                role, _unescape(text, _TEXT_DELIMITERS).alias("text")
            ),
        )

    return F.flatten(
        F.transform(F.array_remove(F.split("formatted", f"{END}\n"), ""), parse_block)
    )


def extract_loss_text() -> Column:
    """Extract, unescape and concatenate the text covered by a formatted piece's loss mask."""

    def extract_span(span: Column) -> Column:
        return _unescape(
            F.substring("formatted", span["start"] + 1, span["length"]),
            _TEXT_DELIMITERS,
        )

    return F.array_join(F.transform("loss_spans", extract_span), "")
