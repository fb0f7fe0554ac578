"""Test encoding against SentencePiece, and token counts against two reference unigram tokenizers."""

import hashlib
import random
import struct
from itertools import product

import pytest
import sentencepiece
import tokenizers

from tests.helpers import create_df, records, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from vocalog.llm import encoding, pieces, queries, token_counts

UNIGRAM, MERGES = 1, 2


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(queries.TOKENIZER_FILE)


def load_sentencepiece(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def build_small_model(model_type, scores):
    """Serialize a minimal SentencePiece model protobuf without byte-fallback pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        ("<unk>", 0, 2),
        ("<s>", 0, 3),
        ("</s>", 0, 3),
        *((piece, score, 1) for piece, score in scores.items()),
    ]
    encoded_pieces = (
        encode_field(
            1, encode_field(1, text.encode()) + struct.pack("<BfBB", 0x15, s, 0x18, t)
        )
        for text, s, t in entries
    )
    return (
        b"".join(encoded_pieces)
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )


def make_tied_scores(rng):
    multichar_pieces = [
        "".join(chars)
        for size in (2, 3, 4)
        for chars in product("ab▁", *["abé"] * (size - 1))
    ]
    return {
        piece: -rng.randint(1, 2) - len(piece)
        for piece in [*"abé▁", *rng.sample(multichar_pieces, 45)]
    }


def make_random_texts(rng, fragments, n_texts=300):
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(n_texts)
    ]


def test_sample_document_round_trips_match_sentencepiece(spark, tables, model):
    processor = load_sentencepiece(model)
    expected = []
    for row in records(tables, "documents"):
        ids = processor.encode(row["text"], add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), processor.decode(ids).encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted(queries.token_round_trips(spark, tables)) == sorted(expected)


def test_edge_case_round_trips_match_sentencepiece(spark, model):
    fragments = [
        " ",
        "  ",
        " " * 17,
        "\n",
        "\t",
        "▁",
        "the",
        "a",
        "é",
        "😀",
        "漢",
        "�",
        "<s>",
        "<0x41>",
        "1",
        "..",
        "\x00",
    ]
    rows = EDGE_CASE_ROWS + list(
        enumerate(make_random_texts(random.Random(1), fragments), 100)
    )
    processor = load_sentencepiece(model)
    docs = documents(spark, rows)
    encoded_df = encoding.encode(docs, model, check_every=10**9)
    expected = [
        (doc_id, processor.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text, *_ in rows
    ]
    assert [(row.doc_id, row.ids) for row in encoded_df.collect()] == expected
    assert encoding.decode(encoded_df, model).collect() == [
        (doc_id, processor.decode(ids)) for doc_id, ids in expected
    ]
    assert encoding.encode(docs.limit(0), model).isEmpty()


def test_decodes_id_sequences_the_encoder_never_produces(spark, model):
    id_sequences = [
        None,
        [],
        [None, 264],
        [0, 264],
        [229, 153, 264],
        [35, 264],
        [1, 1, 264, 2, 264],
        [28705, 28705, 264],
    ]
    decoded_df = encoding.decode(
        create_df(spark, "doc_id int, ids array<long>", enumerate(id_sequences)), model
    )
    expected = [
        load_sentencepiece(model).decode([1, *(k for k in ids or [] if k is not None)])
        for ids in id_sequences
    ]
    assert collect_sorted(decoded_df) == list(enumerate(expected))


@pytest.mark.parametrize("seed", range(5))
def test_bpe_handles_tied_merges_and_unknown_runs_with_cache_eviction(
    seed, monkeypatch
):
    monkeypatch.setattr(pieces, "_MEMO_CHARACTERS", 200)
    rng = random.Random(seed)
    codec = encoding.BpeCodec(build_small_model(MERGES, make_tied_scores(rng)))
    texts = make_random_texts(rng, "aabbé xß")
    expected = codec.library.encode(texts, add_bos=True, add_eos=True)
    assert codec.encode(texts).to_pylist() == [
        struct.pack(f"<{len(ids)}I", *ids) for ids in expected
    ]


def test_non_bpe_model_fails_validation(spark):
    unigram_model = build_small_model(UNIGRAM, {"▁": -1, "a": -1, "b": -1, "▁ab": -1})
    with pytest.raises(Exception, match="differ from sentencepiece"):
        encoding.encode(documents(spark, [(1, "ab")]), unigram_model).collect()


def test_detects_incorrect_merge_in_text_not_sampled_for_full_validation():
    codec = encoding.BpeCodec(
        build_small_model(UNIGRAM, {"▁": -1, "a": -1, "b": -1, "▁ab": -1})
    )
    for valid_batch in (["a", "b"], ["a"], [""]):
        codec.encode(valid_batch)
    with pytest.raises(ValueError, match="differ from sentencepiece"):
        codec.encode(["a", "b", "ab"])


def reference_unigram_counts(model, texts):
    processor = load_sentencepiece(model)
    non_control_ids = [k for k in range(len(processor)) if not processor.is_control(k)]
    vocabulary = [
        (processor.id_to_piece(k), processor.get_score(k)) for k in non_control_ids
    ]
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.Unigram(vocabulary, 0, processor.is_byte(3))
    )
    return [
        len(tokenizer.encode(processor.normalize(text or "")).ids) for text in texts
    ]


def test_sample_document_token_counts_match_reference(spark, tables, model):
    rows = records(tables, "documents")
    expected = zip(
        [row["doc_id"] for row in rows],
        reference_unigram_counts(model, [row["text"] for row in rows]),
    )
    assert collect_sorted(queries.unigram_token_counts(spark, tables)) == sorted(
        expected
    )


def test_edge_case_token_counts_match_reference(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    actual = [row.n_tokens for row in token_counts.count_tokens(docs, model).collect()]
    assert actual == reference_unigram_counts(
        model, [text for _, text, *_ in EDGE_CASE_ROWS]
    )
    assert token_counts.count_tokens(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize("seed", range(8))
def test_tie_breaking_between_segmentations_of_different_lengths(seed):
    rng = random.Random(seed)
    scores = {
        piece: -len(piece) - rng.choice([0, 0, 0, 1]) for piece in make_tied_scores(rng)
    }
    unigram_model = build_small_model(UNIGRAM, scores)
    texts = make_random_texts(rng, "aaabbbé xß")
    (counts,) = token_counts.UnigramCounter(unigram_model).columns(texts)
    assert counts.tolist() == reference_unigram_counts(unigram_model, texts)
    assert counts.tolist() == [
        len(ids) for ids in load_sentencepiece(unigram_model).encode(texts)
    ]
