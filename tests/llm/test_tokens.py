"""Check WordPiece token counts and BPE token IDs against the ``tokenizers`` library."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from postlens.llm import bpe_codec, bpe_words, memo
from postlens.llm.bpe import decode_documents, encode_documents
from postlens.llm.bpe_codec import Decoder, Encoder
from postlens.llm.bpe_transducer import BUFFER_LOOKAHEADS, MergeList, BpeTransducer
from postlens.llm.token_counts import PieceAutomaton, count_tokens
from postlens.llm.tokenizer_files import symbols_to_bytes, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, values
from tests.support import make_df

EDGE_CASE_FRAGMENTS = [
    *"aeioust'lrm .,!1²\n\t\x1c\x85\xa0Σİß漢😀̣́각",
    "the",
    "'ll",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=60
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec(request):
    path = resolve_tokenizer_path(request.param)
    return Encoder(path), Decoder(path), Tokenizer.from_file(path)


def encode_token_ids(encoder, text):
    return np.frombuffer(b"".join(encoder.encode(text)), "<i4")


@settings(max_examples=300, deadline=None)
@given(
    st.sets(st.from_regex(r"(##)?[abé]{1,4}", fullmatch=True), max_size=25),
    st.text("abé", min_size=1),
)
def test_piece_counts_match_wordpiece(tokens, word):
    model = WordPiece(
        {token: token_id for token_id, token in enumerate(["[UNK]", *tokens])},
        unk_token="[UNK]",
    )
    model.max_input_chars_per_word = len(word)
    pieces = [token.value for token in model.tokenize(word)]
    assert PieceAutomaton.from_word_pieces(tokens).count(word.encode()) == (
        0 if pieces == ["[UNK]"] else len(pieces)
    )


def test_count_tokens_matches_greedy_longest_match(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    pieces = {
        *map(symbols_to_bytes, Tokenizer.from_file(path).get_vocab()),
        *(b" %c" % byte for byte in range(256)),
    }

    def count_greedy_tokens(word):
        count, start = 0, 0
        while start < len(word):
            start = next(
                end
                for end in range(min(start + 130, len(word)), start, -1)
                if word[start:end] in pieces
            )
            count += 1
        return count

    count_rows = collect_sorted_by_id(
        count_tokens(documents(spark, EDGE_CASE_TEXTS), PieceAutomaton.from_file(path))
    )
    for row, words in zip(
        count_rows,
        [(text or "").encode().split() for text in EDGE_CASE_TEXTS],
        strict=True,
    ):
        assert (row["n_words"], row["n_unknown"]) == (len(words), 0)
        assert row["n_tokens"] == sum(
            count_greedy_tokens(b" " + word) for word in words
        )


def test_unknown_word_counts_as_one_token(spark, tmp_path):
    Tokenizer(WordPiece({"un": 0, "##able": 1})).save(str(tmp_path / "pieces.json"))
    counts_df = count_tokens(
        documents(spark, ["unable able unab"]),
        PieceAutomaton.from_file(tmp_path / "pieces.json"),
    )
    assert collect_sorted_by_id(counts_df) == [
        {"doc_id": 0, "n_words": 3, "n_tokens": 4, "n_unknown": 2}
    ]


@pytest.mark.parametrize("seed", range(40))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng, rules = random.Random(seed), {}
    while len(rules) < 10:
        rules.setdefault(
            (rng.randrange(4 + len(rules)), rng.randrange(4 + len(rules))),
            4 + len(rules),
        )
    merges = MergeList(
        [(*pair, merged) for pair, merged in rules.items()], [0, 1], [2, 3]
    )
    word = bytes(rng.choices([0, 1], k=3000))
    expected = [*word[:-1], word[-1] + 2]
    for (left, right), merged in rules.items():
        expected = list(bytes(expected).replace(bytes([left, right]), bytes([merged])))

    transducer, tokens = BpeTransducer(merges), []
    for start in range(0, len(word), 7):
        tokens += transducer.feed(word[start : start + 7])
        assert len(transducer.buffer) <= BUFFER_LOOKAHEADS * merges.lookahead
    assert tokens + transducer.end_word() == expected


def test_merge_chain_lookahead_depends_on_merge_order():
    chain = [(byte, byte + 1, 100 + byte) for byte in range(20)]
    assert MergeList(chain[::-1], range(21), range(21)).lookahead == 21
    assert MergeList(chain, range(21), range(21)).lookahead == 2
    with pytest.raises(ValueError, match="before it is used"):
        MergeList([(5, 0, 6), (0, 1, 5)], [0, 1], [0, 1])


@pytest.mark.parametrize("window", [3, 16_384])
@settings(max_examples=300, deadline=None)
@given(text=edge_case_texts)
def test_encode_and_decode_match_reference(codec, window, text):
    encoder, decoder, reference = codec
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe_codec, "WINDOW_CHARS", window)
        patch.setattr(bpe_words, "WINDOW_CHARS", window)
        patch.setattr(bpe_codec, "WINDOW_TOKENS", window)
        patch.setattr(memo, "MAX_REMEMBERED", 5)
        ids = encode_token_ids(encoder, text)
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert "".join(decoder.decode(ids)) == reference.decode(
            ids.tolist(), skip_special_tokens=False
        )


def test_encode_matches_reference_for_first_two_unicode_planes(codec):
    encoder, _, reference = codec
    texts = [
        f"A{chr(code_point)}! {chr(code_point)}1"
        for code_point in [*range(0xD800), *range(0xE000, 0x20000)]
    ]
    expected = (
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    )
    assert [
        text
        for text, ids in zip(texts, expected)
        if encode_token_ids(encoder, text).tolist() != ids
    ] == []


@settings(max_examples=100, deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 60_000), max_size=20))
def test_decode_matches_reference_for_arbitrary_ids(codec, ids):
    _, decoder, reference = codec
    assert "".join(decoder.decode(np.array(ids, int))) == reference.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("packed", [False, True])
def test_encode_and_decode_documents_match_reference(spark, codec, packed):
    encoder, decoder, reference = codec
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    expected_texts = [
        reference.decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]
    encoded_df = encode_documents(
        documents(spark, EDGE_CASE_TEXTS), encoder, packed=packed, decoder=decoder
    )
    for row, ids, text in zip(
        collect_sorted_by_id(encoded_df), expected_ids, expected_texts, strict=True
    ):
        assert row["token_ids"] == (np.array(ids, "<u4").tobytes() if packed else ids)
        assert (row["n_tokens"], row["decoded"]) == (len(ids), text)
    assert values(decode_documents(encoded_df, decoder), "decoded") == expected_texts


def test_readable_decoding_restores_words_and_skips_nulls(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    rows = [
        (0, [*encode_token_ids(Encoder(path), "Crème  BRÛLÉE 😀").tolist(), None, -1]),
        (1, None),
    ]
    decoded_df = decode_documents(
        make_df(spark, rows, "doc_id int, token_ids array<int>"),
        Decoder(path, readable=True),
    )
    assert values(decoded_df, "decoded") == ["crème brûlée 😀 ", ""]
