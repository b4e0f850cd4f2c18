import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, read_sample_texts
from waybill.llm import queries
from waybill.llm.corpus import BYTE_PAIR_FILE, tokenizer_path
from waybill.llm.token_counts import count_tokens, read_merges, count_word_tokens

REFERENCE_TOKENIZER = Tokenizer.from_file(tokenizer_path(BYTE_PAIR_FILE))
MERGES = read_merges(tokenizer_path(BYTE_PAIR_FILE))


def reference_token_counts(texts):
    return [
        len(tokens)
        for tokens in REFERENCE_TOKENIZER.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_edge_case_counts_match_reference_tokenizer(spark):
    counts_df = count_tokens(documents(spark, EDGE_CASE_TEXTS), MERGES)
    assert collect_by_id(counts_df, "n_tokens") == reference_token_counts(
        EDGE_CASE_TEXTS
    )
    assert collect_by_id(counts_df, "n_bytes") == [
        len((text or "").encode()) for text in EDGE_CASE_TEXTS
    ]


def test_unicode_splitting_matches_reference_tokenizer(spark):
    code_points = [*range(0xD800), *range(0xE000, 0x40000, 7)]
    texts = [
        "".join(f"a{chr(c)}'s 1{chr(c)}\n\n" for c in code_points[i : i + 50])
        for i in range(0, len(code_points), 50)
    ]
    assert collect_by_id(
        count_tokens(documents(spark, texts), MERGES), "n_tokens"
    ) == reference_token_counts(texts)


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("aehinrstné", min_size=1, max_size=60))
def test_word_token_count_matches_reference_tokenizer(word):
    assert [count_word_tokens(word, MERGES.ranks)] == reference_token_counts([word])


def test_equal_rank_pairs_merge_left_to_right():
    assert (
        count_word_tokens("aaab", {("a", "a"): 0, ("a", "b"): 1, ("aa", "ab"): 2}) == 1
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        read_merges(tokenizer_path("word_bpe_49k.json"))


def test_token_counts_query_matches_reference_on_sample_corpus(spark, medium_feed):
    rows = sorted(queries.token_counts(spark, medium_feed).collect())
    assert [(row.n_tokens, row.over_limit) for row in rows] == [
        (count, count > 512)
        for count in reference_token_counts(read_sample_texts(medium_feed))
    ]
