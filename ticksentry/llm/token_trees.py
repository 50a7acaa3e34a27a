"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree over its pre-tokens. A leaf covers a short run of pre-tokens, and each node stores the
character and token counts of its subtree. The trees are stored as two array columns in heap order (root at 1, children
of ``i`` at ``2i`` and ``2i + 1``), so they can be persisted with the texts and edited again later.

The leaves affected by an edit are located by character counts. Those leaves and the ones containing the adjacent
characters are re-encoded, and their ancestors' sums are updated. Leaves end only where two adjacent characters
guarantee a pre-token boundary, so the count always matches a full encoding of the edited text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksentry.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    slice_batches_by_bytes,
)
from ticksentry.llm.corpus import doc_id, sanitized_text
from ticksentry.llm.tokenizer import ENCODE_BYTES, PieceEncoder, broadcast_encoder

EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"
PIECES_PER_LEAF = 16
_TREES_SCHEMA = "doc_id long, text string, n_tokens long, char_tree array<int>, token_tree array<int>"
_CHARS, _TOKENS = 0, 1


class SumTree:
    """A segment tree whose ``nodes`` are rows of (character count, token count)."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SumTree":
        """Build the smallest tree that fits ``leaves``."""
        width = 1 << (len(leaves) - 1).bit_length()
        nodes = np.zeros((2 * width, 2), np.int32)
        nodes[width : width + len(leaves)] = leaves
        tree = cls(nodes)
        tree._sum_up(width, 2 * width - 1)
        return tree

    @property
    def _width(self) -> int:
        return len(self.nodes) // 2

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the leaf containing a character position, or the nearest leaf, with its start and end offsets."""
        position = max(0, min(position, self.nodes.item(1, _CHARS) - 1))
        node = 1
        start = 0
        while node < self._width:
            node *= 2
            if position >= start + self.nodes.item(node, _CHARS):
                start += self.nodes.item(node, _CHARS)
                node += 1
        return node, start, start + self.nodes.item(node, _CHARS)

    def replace(self, first: int, last: int, prefix_sums: np.ndarray) -> None:
        """Distribute new pieces, given as prefix sums, across leaves ``first`` through ``last``.

        The tree is rebuilt with more leaves only if those leaves would grow to four times their target size.
        """
        num_leaves = last - first + 1
        if len(prefix_sums) <= 4 * PIECES_PER_LEAF * num_leaves:
            self.nodes[first : last + 1] = _compute_leaf_sums(prefix_sums, num_leaves)
            self._sum_up(first, last)
        else:
            leaves = np.concatenate(
                [
                    self.nodes[self._width : first],
                    _compute_leaf_sums(prefix_sums),
                    self.nodes[last + 1 :],
                ]
            )
            self.nodes = SumTree.over(leaves[leaves[:, _CHARS] > 0]).nodes

    def _sum_up(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            children = self.nodes[2 * first : 2 * last + 2]
            np.add(children[::2], children[1::2], out=self.nodes[first : last + 1])


def _compute_leaf_sums(
    prefix_sums: np.ndarray, num_leaves: int | None = None
) -> np.ndarray:
    """Split pieces evenly across ``num_leaves`` leaves (by default based on ``PIECES_PER_LEAF``) and return their sums."""
    num_pieces = len(prefix_sums) - 1
    num_leaves = num_leaves or num_pieces // PIECES_PER_LEAF + 1
    boundaries = prefix_sums[np.arange(num_leaves + 1) * num_pieces // num_leaves]
    return boundaries[1:] - boundaries[:-1]


def _iter_piece_prefix_sums(
    encoder: PieceEncoder, texts: pa.Array
) -> Iterator[np.ndarray]:
    """Yield the cumulative (character, token) counts at the piece boundaries of each text."""
    pieces = encoder.pieces(texts)
    prefix_sums = np.column_stack(
        [
            lengths_to_offsets(pieces.char_counts()),
            lengths_to_offsets(pieces.token_counts()),
        ]
    )
    return (
        prefix_sums[start : stop + 1]
        for start, stop in zip(pieces.offsets, pieces.offsets[1:])
    )


@dataclass
class _EditRegion:
    """A run of consecutive leaves, their character range, and the ``(start, end, replacement)`` edits within it."""

    first_leaf: int
    start: int
    last_leaf: int = 0
    end: int = 0
    edits: list[tuple[int, int, str]] = field(default_factory=list)


def _group_edits_by_region(
    tree: SumTree, text_length: int, edits: list[dict]
) -> list[_EditRegion]:
    regions, cursor = [], 0
    for edit in edits:
        start = min(max(edit["start"], cursor), text_length)
        cursor = min(max(edit["start"] + edit["length"], start), text_length)
        first_leaf, leaf_start, _ = tree.leaf_at(start - 1)
        if not regions or first_leaf > regions[-1].last_leaf:
            regions.append(_EditRegion(first_leaf, leaf_start))
        regions[-1].last_leaf, _, regions[-1].end = tree.leaf_at(cursor)
        regions[-1].edits.append((start, cursor, edit["replacement"]))
    return regions


def _splice_text(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _build_tree_batch(
    doc_ids: pa.Array,
    texts: pa.Array,
    trees: list[SumTree],
    **extra_columns: np.ndarray,
) -> pa.RecordBatch:
    nodes = np.concatenate([tree.nodes for tree in trees])
    offsets = lengths_to_offsets([len(tree.nodes) for tree in trees])
    columns = {
        "doc_id": doc_ids,
        "text": texts,
        "n_tokens": nodes[offsets[:-1] + 1, _TOKENS].astype(np.int64),
        "char_tree": to_list_array(nodes[:, _CHARS], offsets),
        "token_tree": to_list_array(nodes[:, _TOKENS], offsets),
    }
    return pa.record_batch(columns | extra_columns)


def _apply_edits_to_batch(
    batch: pa.RecordBatch, encoder: PieceEncoder
) -> pa.RecordBatch:
    (char_counts, offsets), (token_counts, _) = flatten_lists(
        batch["char_tree"]
    ), flatten_lists(batch["token_tree"])
    trees = [
        SumTree(nodes)
        for nodes in np.split(
            np.column_stack([char_counts, token_counts]), offsets[1:-1]
        )
    ]
    texts, edited_regions, excerpts = [], [], []
    for row_idx, (text, edits) in enumerate(
        zip(batch["text"].to_pylist(), batch["edits"].to_pylist())
    ):
        regions = _group_edits_by_region(trees[row_idx], len(text), edits)
        texts.append(
            _splice_text(
                text,
                0,
                len(text),
                [edit for region in regions for edit in region.edits],
            )
        )
        # Process regions right to left so that an update doesn't shift the offsets of the remaining ones.
        for region in reversed(regions):
            edited_regions.append((row_idx, region))
            excerpts.append(_splice_text(text, region.start, region.end, region.edits))

    reencoded_chars = np.zeros(len(batch), np.int64)
    for (row_idx, region), prefix_sums in zip(
        edited_regions,
        _iter_piece_prefix_sums(encoder, pa.array(excerpts, pa.string())),
    ):
        tree = trees[row_idx]
        tree.replace(
            tree.leaf_at(region.start)[0], tree.leaf_at(region.end - 1)[0], prefix_sums
        )
        reencoded_chars[row_idx] += prefix_sums[-1, _CHARS] - prefix_sums[0, _CHARS]
    extra_columns = {
        "n_tokens_before": token_counts[offsets[:-1] + 1].astype(np.int64),
        "reencoded_chars": reencoded_chars,
    }
    return _build_tree_batch(
        batch["doc_id"], pa.array(texts, pa.string()), trees, **extra_columns
    )


def build_token_trees(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens``, ``char_tree`` and ``token_tree`` for each input row, without a shuffle.

    No special tokens are added. Null text is treated as empty and has no tokens. Ids may be null or duplicated. Empty
    input produces empty output, and other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, ENCODE_BYTES):
            trees = [
                SumTree.over(_compute_leaf_sums(prefix_sums))
                for prefix_sums in _iter_piece_prefix_sums(get_encoder(), batch["text"])
            ]
            yield _build_tree_batch(batch["doc_id"], batch["text"], trees)

    return docs.select(doc_id(), sanitized_text()).mapInArrow(
        build_partition, _TREES_SCHEMA
    )


def apply_edits(
    trees: DataFrame, edits: Column, tokenizer_file: str | None = None
) -> DataFrame:
    """Edit texts and update their trees without a shuffle, adding ``n_tokens_before`` and ``reencoded_chars``.

    ``edits`` is an ``EDITS_SCHEMA`` array per row. Each edit replaces ``length`` code points at ``start`` with
    ``replacement``. Offsets are zero-based and refer to the text before this call. The tokenizer must be the one used
    to build the trees.

    Edits are applied in order of start, length and replacement. Ranges are clipped to the text and exclude anything an
    earlier edit removed. A null array or an edit with a null start is a no-op. A null or negative length removes
    nothing, and a null replacement inserts nothing.
    """
    get_encoder = broadcast_encoder(trees.sparkSession, tokenizer_file)

    def normalize_edit(edit: Column) -> Column:
        length = F.coalesce(edit["length"].cast("long"), F.lit(0)).alias("length")
        replacement = F.make_valid_utf8(
            F.coalesce(edit["replacement"], F.lit(""))
        ).alias("replacement")
        return F.struct(edit["start"].cast("long").alias("start"), length, replacement)

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _apply_edits_to_batch(batch, get_encoder())
            for batch in slice_batches_by_bytes(batches, ENCODE_BYTES)
        )

    valid_edits = F.transform(
        F.filter(edits, lambda edit: edit["start"].isNotNull()), normalize_edit
    )
    sorted_edits = F.sort_array(
        F.coalesce(valid_edits, F.array().cast(EDITS_SCHEMA))
    ).alias("edits")
    trees_with_edits = trees.select(
        "doc_id", "text", "char_tree", "token_tree", sorted_edits
    )
    return trees_with_edits.mapInArrow(
        edit_partition, f"{_TREES_SCHEMA}, n_tokens_before long, reencoded_chars long"
    )
