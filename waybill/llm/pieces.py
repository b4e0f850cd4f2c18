"""Encode texts as SentencePiece ids using unigram Viterbi search, and decode them back to text.

The search (Kudo, "Subword regularization", 2018) selects the segmentation with the highest sum of log
scores. Texts are not normalized, so with byte fallback decoding restores every text exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from waybill.llm.arrays import to_list_array, sizes_to_offsets, slice_by_size
from waybill.llm.batches import annotate, to_valid_utf8
from waybill.llm.trie import NO_KEY, DoubleArrayTrie

# SentencePiece conventions: the whitespace marker, the surface form of an unknown character, and
# its score penalty relative to the lowest-scoring piece.
SPACE_MARKER = "\u2581"
UNKNOWN_SURFACE = " \u2047 "
UNKNOWN_PENALTY = 10.0
# Larger chunks contain more repeated words, and each distinct word is encoded only once per chunk.
ENCODING_CHUNK_BYTES = 4 << 20
LATTICE_CHARACTERS = 1 << 16


@dataclass(frozen=True)
class SentencePieceModel:
    """A SentencePiece vocabulary. ``surfaces`` maps each id to its bytes, with space markers replaced by spaces."""

    trie: DoubleArrayTrie
    log_scores: np.ndarray
    surfaces: pa.BinaryArray
    unknown_id: int
    byte_ids: np.ndarray | None
    prefix: str


def read_sentencepiece_model(path: str) -> SentencePieceModel:
    """Load the vocabulary from a ``.model`` file. The file is only needed on the submitting machine.

    Unigram scores are used as is. A BPE model stores merge ranks instead, which are converted to log
    scores using Zipf's law: the piece at rank n has a probability proportional to 1 / n. The resulting
    ids decode as usual, but the segmentation may differ from the one BPE merges would produce.
    """
    processor = SentencePieceProcessor(model_file=path)
    surfaces, vocab, byte_ids = [], {}, {}
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
        if processor.is_byte(piece_id):
            surfaces.append(bytes.fromhex(piece[3:5]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif processor.is_unknown(piece_id):
            surfaces.append(UNKNOWN_SURFACE.encode())
        elif processor.is_control(piece_id) or processor.is_unused(piece_id):
            surfaces.append(b"")
        else:
            surfaces.append(piece.encode())
            vocab[piece] = piece_id
    if any(" " in piece.lstrip(" ") for piece in vocab):
        raise ValueError(f"{path} has pieces that reach across words")

    scores = np.array([processor.get_score(piece_id) for piece_id in vocab.values()])
    if (scores == scores.round()).all():
        zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(zipf_weights / zipf_weights.sum()).astype(np.float32)
    log_scores = np.full(len(surfaces), scores.min() - UNKNOWN_PENALTY, np.float64)
    log_scores[list(vocab.values())] = scores
    return SentencePieceModel(
        trie=DoubleArrayTrie(vocab),
        log_scores=log_scores,
        surfaces=pa.array(surfaces, pa.binary()),
        unknown_id=processor.unk_id(),
        byte_ids=(
            np.array([byte_ids[byte] for byte in range(256)], np.int32)
            if byte_ids
            else None
        ),
        prefix=" " if processor.normalize("a").startswith(SPACE_MARKER) else "",
    )


def encode_pieces(
    docs: DataFrame, model: SentencePieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each row's full ``text``, returning the ``keep`` columns and ``piece_ids``.

    Null or empty text yields no pieces. An out-of-vocabulary character, including a literal U+2581,
    falls back to its UTF-8 bytes, or to one unknown id if the model has no byte pieces. Score ties go to
    the segmentation with the longer last piece. A ``piece_ids`` column in ``keep`` is overwritten.
    """
    fields = {"piece_ids": "array<int>"}
    return annotate(
        docs,
        keep,
        [to_valid_utf8()],
        lambda texts: [_encode(model, texts)],
        fields,
        ENCODING_CHUNK_BYTES,
    )


def decode_pieces(
    encoded: DataFrame, model: SentencePieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``piece_ids``, returning the ``keep`` columns and the ``decoded`` text.

    A null or empty list decodes to an empty string. Control pieces are dropped, null or out-of-range ids
    decode as the unknown piece, and invalid UTF-8 becomes U+FFFD. A ``decoded`` column in ``keep`` is
    overwritten.
    """
    piece_ids = F.coalesce("piece_ids", F.array())
    return annotate(
        encoded,
        keep,
        [piece_ids],
        lambda id_lists: [_decode(model, id_lists)],
        {"decoded": "string"},
    )


def check_round_trip(
    docs: DataFrame, model: SentencePieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode like ``encode_pieces``, adding ``n_pieces`` and ``round_trips`` (whether decoding restores the text)."""

    def encode_and_verify(texts: pa.Array) -> list[pa.Array]:
        piece_ids = _encode(model, texts)
        return [
            piece_ids,
            pc.list_value_length(piece_ids).cast(pa.int64()),
            pc.equal(_decode(model, piece_ids), texts),
        ]

    fields = {"piece_ids": "array<int>", "n_pieces": "bigint", "round_trips": "boolean"}
    return annotate(
        docs, keep, [to_valid_utf8()], encode_and_verify, fields, ENCODING_CHUNK_BYTES
    )


def _encode(model: SentencePieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode texts, segmenting each distinct word once. A word includes its leading spaces and ends at the next space."""
    prefixed = [
        (model.prefix + text).encode() if text else b"" for text in texts.to_pylist()
    ]
    data = b"".join(prefixed)
    text_offsets = sizes_to_offsets(list(map(len, prefixed)))
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    ).dictionary_encode()

    batches = slice_by_size(
        pc.utf8_length(words.dictionary).to_numpy(), LATTICE_CHARACTERS
    )
    encoded = pa.chunked_array(
        (_encode_words(model, words.dictionary[batch]) for batch in batches),
        pa.list_(pa.int32()),
    )
    ids_per_word = encoded.combine_chunks().take(words.indices)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(np.searchsorted(word_offsets, text_offsets)),
        ids_per_word.values,
    )


def _encode_words(model: SentencePieceModel, words: pa.Array) -> pa.ListArray:
    code_points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    word_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
    is_start = np.zeros(len(code_points), bool)
    is_start[word_offsets[:-1]] = True
    lattice = model.trie.keys_ending(code_points, is_start)
    lattice[lattice[:, 0] == NO_KEY, 0] = model.unknown_id

    ends, piece_ids = _viterbi_search(lattice, model.log_scores)
    is_unknown = piece_ids == model.unknown_id
    if model.byte_ids is not None and is_unknown.any():
        oov_chars = code_points[ends[is_unknown] - 1]
        n_ids = np.ones(len(ends), np.int64)
        n_ids[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_chars, side="right"
        )
        ends, piece_ids, is_unknown = (
            np.repeat(values, n_ids) for values in (ends, piece_ids, is_unknown)
        )
        piece_ids[is_unknown] = model.byte_ids[
            np.frombuffer(oov_chars.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]
    return to_list_array(
        piece_ids, np.diff(np.searchsorted(ends, word_offsets, side="right"))
    )


def _find_split_points(lattice: np.ndarray) -> np.ndarray:
    """Find the positions that no piece spans. Every path passes through them, even in scripts without spaces."""
    positions = np.arange(len(lattice))
    earliest_start = (
        positions - lattice.shape[1] + (lattice[:, ::-1] != NO_KEY).argmax(axis=1)
    )
    suffix_min_start = np.minimum.accumulate(earliest_start[:0:-1])[::-1]
    return positions[np.append(suffix_min_start == positions[:-1], True)]


def _viterbi_search(
    lattice: np.ndarray, log_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi search on all independent segments at once, returning the selected pieces' end positions and ids."""
    log_scores = np.append(log_scores, -np.inf)
    split_points = _find_split_points(lattice)
    lengths = np.diff(split_points)
    by_length = np.argsort(lengths)
    starts = split_points[by_length]
    lengths = lengths[by_length]
    best_scores = np.zeros(len(lattice))
    last_length = np.zeros(len(lattice), np.int64)
    for prefix_length in range(1, lengths[-1] + 1):
        ends = starts[lengths.searchsorted(prefix_length) :] + prefix_length
        piece_lengths = np.arange(min(prefix_length, lattice.shape[1]), 0, -1)
        # A segment's first piece has no preceding score; mask that slot, which belongs to the previous segment.
        prev_scores = best_scores[ends[:, None] - piece_lengths] * (
            piece_lengths < prefix_length
        )
        path_scores = (
            prev_scores + log_scores[lattice[ends, piece_lengths[0] - 1 :: -1]]
        )
        best_idx = path_scores.argmax(axis=1)
        best_scores[ends], last_length[ends] = (
            path_scores[np.arange(len(ends)), best_idx],
            piece_lengths[best_idx],
        )

    is_end = np.zeros(len(lattice), bool)
    is_end[0] = True
    ends = split_points[1:]
    while len(ends):
        is_end[ends] = True
        ends = ends - last_length[ends]
        ends = ends[~is_end[ends]]
    ends = np.flatnonzero(is_end)[1:]
    return ends, lattice[ends, last_length[ends] - 1]


def _decode(model: SentencePieceModel, id_lists: pa.ListArray) -> pa.StringArray:
    ids = id_lists.flatten().fill_null(model.unknown_id).to_numpy()
    surfaces = model.surfaces.take(
        np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    )
    joined = pc.binary_join(
        to_list_array(surfaces, pc.list_value_length(id_lists).to_numpy()), b""
    )
    texts = (
        data.decode(errors="replace").removeprefix(model.prefix)
        for data in joined.to_pylist()
    )
    return pa.array(texts, pa.string())
