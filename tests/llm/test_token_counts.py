"""Tests for token counts against the unigram encoders of ``tokenizers`` and SentencePiece."""

import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from matchlake.llm.inputs import tokenizer_file
from matchlake.llm.recipe import COUNTING_VOCABULARY
from matchlake.llm.token_counts import TokenCounter, UnigramVocabulary, count_tokens
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_texts,
    sort_rows,
    generate_text,
)

# Use few symbols and scores so that most texts have several optimal segmentations.
TIED_PIECES = st.dictionaries(
    st.text("ab.é▁", min_size=1, max_size=4),
    st.sampled_from([-1.0, -2.0, -3.0]),
    min_size=1,
)
TEXTS = st.lists(st.text("ab.é▁x語", max_size=30), max_size=8)
# Appending this protobuf field to a model file sets its model type to BPE.
BPE_TYPE = b"\x12\x02\x18\x02"


def count_reference_tokens(
    vocabulary: UnigramVocabulary, texts: list[str]
) -> list[int]:
    min_score = min(score for _, score in vocabulary.pieces)
    reserved_pieces = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((piece, min_score) for piece in reserved_pieces), *vocabulary.pieces]
    tokenizer = Tokenizer(Unigram(pieces, 0, vocabulary.byte_fallback))
    if vocabulary.normalizer:
        texts = map(
            SentencePieceProcessor(model_proto=vocabulary.normalizer).normalize, texts
        )
    return [len(tokenizer.encode(text).ids) for text in texts]


def build_sentencepiece_model(pieces: dict[str, float]) -> bytes:
    """Serialize a unigram model with the given pieces to protocol buffer wire format."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        piece_bytes = piece.encode()
        body = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece_bytes),
            piece_bytes,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(body), body)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*piece, 1) for piece in pieces.items()
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(TIED_PIECES, TEXTS, st.booleans())
def test_tie_breaking_and_unknown_tokens_match_tokenizers(pieces, texts, byte_fallback):
    vocabulary = UnigramVocabulary(tuple(pieces.items()), byte_fallback)
    (counts,) = TokenCounter(vocabulary).count([text.encode() for text in texts])
    assert counts.tolist() == count_reference_tokens(vocabulary, texts)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(pieces=TIED_PIECES, texts=TEXTS)
def test_counts_from_model_file_match_sentencepiece(tmp_path_factory, pieces, texts):
    path = tmp_path_factory.mktemp("vocabulary") / "made_up.model"
    path.write_bytes(build_sentencepiece_model(pieces))
    texts = [text.replace("▁", " ") for text in texts]
    counter = TokenCounter(
        UnigramVocabulary.from_sentencepiece(str(path)), with_bpe=True
    )
    for counts, model_type in zip(
        counter.count([text.encode() for text in texts]), (b"", BPE_TYPE)
    ):
        model = SentencePieceProcessor(model_proto=path.read_bytes() + model_type)
        assert counts.tolist() == [len(model.encode(text)) for text in texts]


def test_real_vocabulary_matches_reference_on_prose_and_edge_case_texts(spark):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file(COUNTING_VOCABULARY)
    )
    rows = [
        (1, generate_text(1, 500)),
        (2, "x = f(1.50)   # “why”\n\n\tdone"),
        (3, "e" * 5000 + " " * 41),
    ]
    rows += make_edge_case_texts()
    texts = [text or "" for _, text in rows]
    byte_counts = [len(text.encode()) for text in texts]
    bpe_counts = map(
        len, SentencePieceProcessor(model_proto=vocabulary.normalizer).encode(texts)
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        byte_counts,
        count_reference_tokens(vocabulary, texts),
        bpe_counts,
    )
    counts_df = count_tokens(make_documents_df(spark, rows), vocabulary, with_bpe=True)
    assert sort_rows(counts_df.collect()) == sort_rows(expected)
    assert count_tokens(make_documents_df(spark, []), vocabulary).collect() == []
