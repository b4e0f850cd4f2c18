import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, read_sample_texts
from waybill.llm import queries
from waybill.llm.corpus import PIECE_FILE, tokenizer_path
from waybill.llm.pieces import decode_pieces, encode_pieces, read_sentencepiece_model
from waybill.llm.trie import NO_KEY, DoubleArrayTrie

REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=tokenizer_path(PIECE_FILE))
MODEL = read_sentencepiece_model(tokenizer_path(PIECE_FILE))


def write_unigram_model(path, byte_fallback=True):
    """Write the reference vocabulary as a unigram model. Scores are multiples of 1/64, so even float32 sums are exact."""
    proto = ModelProto.FromString(REFERENCE_TOKENIZER.serialized_model_proto())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece, score in zip(proto.pieces, MODEL.log_scores):
        piece.score = round(score * 64) / 64 if piece.type == piece.NORMAL else 0
    if not byte_fallback:
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    path.write_bytes(proto.SerializeToString())
    return str(path)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.sets(st.text("abé😀", min_size=1, max_size=4), min_size=1),
    st.text("abcé😀🧪", max_size=20),
)
def test_trie_matches_brute_force_substring_lookup(keys, text):
    ids = {key: i for i, key in enumerate(sorted(keys))}
    matches = DoubleArrayTrie(ids).keys_ending(
        np.array(list(map(ord, text)), int), np.zeros(len(text), bool)
    )
    for (end, length_idx), key_id in np.ndenumerate(matches):
        assert key_id == (
            ids.get(text[end - length_idx - 1 : end], NO_KEY)
            if length_idx < end
            else NO_KEY
        )


def test_unigram_encoding_matches_sentencepiece(spark, small_feed, tmp_path):
    path = write_unigram_model(tmp_path / "unigram.model")
    texts = [
        text for text in EDGE_CASE_TEXTS if text and "▁" not in text and len(text) < 100
    ] + read_sample_texts(small_feed)
    encoded = encode_pieces(documents(spark, texts), read_sentencepiece_model(path))
    assert collect_by_id(encoded, "piece_ids") == SentencePieceProcessor(
        model_file=path
    ).encode(texts)


def test_out_of_vocabulary_character_is_unknown_without_byte_fallback(spark, tmp_path):
    path = write_unigram_model(tmp_path / "unigram.model", byte_fallback=False)
    model = read_sentencepiece_model(path)
    encoded = encode_pieces(documents(spark, ["a\U0010ffffb"]), model)
    assert collect_by_id(encoded, "piece_ids") == SentencePieceProcessor(
        model_file=path
    ).encode(["a\U0010ffffb"])
    assert collect_by_id(decode_pieces(encoded, model), "decoded") == ["a ⁇ b"]


def test_edge_case_texts_round_trip_and_match_sentencepiece_decoding(spark):
    encoded = encode_pieces(documents(spark, EDGE_CASE_TEXTS), MODEL)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert collect_by_id(decode_pieces(encoded, MODEL), "decoded") == texts
    assert [
        REFERENCE_TOKENIZER.decode(ids)
        for ids in collect_by_id(encoded, "piece_ids")
        if ids
    ] == [text for text in texts if text]


def test_decodes_null_control_and_invalid_ids(spark):
    word_id = REFERENCE_TOKENIZER.piece_to_id("▁word")
    lead_byte_id = REFERENCE_TOKENIZER.piece_to_id("<0xE2>")
    id_sequences = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, None, -1, 10**6],
        [lead_byte_id],
    ]
    encoded = spark.createDataFrame(
        list(enumerate(id_sequences)), "doc_id bigint, piece_ids array<int>"
    )
    assert collect_by_id(decode_pieces(encoded, MODEL), "decoded") == [
        "",
        "",
        "word word",
        "word" + " ⁇ " * 3,
        "�",
    ]


def test_query_round_trips_sample_corpus_and_never_scores_below_bpe(spark, medium_feed):
    rows = sorted(queries.piece_round_trip(spark, medium_feed).collect())
    texts = read_sample_texts(medium_feed)
    assert REFERENCE_TOKENIZER.decode([row.piece_ids for row in rows]) == texts
    assert all(row.round_trips and row.n_pieces == len(row.piece_ids) for row in rows)
    for row, bpe_ids in zip(rows, REFERENCE_TOKENIZER.encode(texts)):
        assert MODEL.log_scores[row.piece_ids].sum() >= MODEL.log_scores[bpe_ids].sum()
