import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadlake.llm.pieces import PieceModel, encode_pieces
from roadlake.llm.token_counts import count_tokens
from roadlake.llm.token_files import TokenFile, _encoder, encode, read_token_files, write_token_files

TEXTS = [
    None, "", " ", "\n", "plain words, and more.", "a  b", "  a b ", "a\n\n b", "x▁y", "a \nb", "tab\tb  \t c",
    "\x00a b\x00", "日本語 テスト。", "é è ✨🎉", "<s> hi </s>", "..., foo., bar..", "don't I'll. we've,",
    "<|endoftext|> x<|endoftext|>y", "A.\nB.,\n", "word " * 5000, "w" * 3000, "plain words, and more.",
]
SCHEMA = "doc_id long, text string, n_tokens string"  # one column's name clashes with a result's


@pytest.fixture
def documents(spark):
    rows = [(7 * i % 23, text, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_piece_ids_and_counts_equal_the_library(documents, tokenizers):
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    for row in encode_pieces(documents, model).collect():
        assert row.token_ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")
        assert row.n_tokens == "x"
    texts = {7 * i % 23: text or "" for i, text in enumerate(TEXTS)}
    for row in count_tokens(documents, model, limit=100).collect():
        n = len(library.encode(texts[row.doc_id]))
        assert tuple(row)[1:] == (len(texts[row.doc_id].encode()), n, n > 100)
    assert encode_pieces(documents.limit(0), model).count() == 0
    assert count_tokens(documents.limit(0), model).count() == 0


def test_any_white_space_gives_the_ids_of_the_libraries(tokenizers):
    draw = random.Random(2)
    spaces = [" "] * 12 + ["\n", "\t", "  ", "\n\n", "    ", "\r\n", "\u00a0", "\u3000", "\x85", ""]
    words = ["a", "the", "word,", "x1", "naïve", "日本", "don't", ".", "=", "return"]
    texts = ["".join(draw.choice(words) + draw.choice(spaces) for _ in range(draw.randint(1, 12))) for _ in range(3_000)]
    texts += ["a\tb\td   c", "x\ty\tz\n\n\nw", "a\tb\tc\td\te     f", "a \t b\tc"]
    model, file = os.path.join(tokenizers, "piece_bpe_32k.model"), os.path.join(tokenizers, "byte_bpe_50k.json")
    pieces, library = SentencePieceProcessor(model_file=model), Tokenizer.from_file(file)
    ids = [np.frombuffer(own, "<u4").tolist() for own in PieceModel(model).encode(texts)]
    assert ids == [pieces.encode(text) for text in texts]
    for text in texts:
        own = np.frombuffer(encode(text, file), "<u4").tolist()
        assert own == [*library.encode(text, add_special_tokens=False).ids, 0], repr(text)


TEXT_WITH_MARKS = "A zorblatti zorblatti! zorblatti; zorblatti.) zorblatti<|endoftext|> l'zorblatti's x² y²."


def test_byte_level_words_are_merged_once_whatever_marks_follow(tokenizers):
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    own = np.frombuffer(encode(TEXT_WITH_MARKS, file), "<u4").tolist()
    assert own == [*library.encode(TEXT_WITH_MARKS, add_special_tokens=False).ids, 0]
    assert [word for word in _encoder(file)[-1] if word.startswith(" zorblatti") and "<" not in word] == [" zorblatti"]


def test_pieces_of_a_word_are_found_once_whatever_marks_follow(tokenizers):
    model = PieceModel(os.path.join(tokenizers, "piece_bpe_32k.model"))
    assert np.frombuffer(model.encode([TEXT_WITH_MARKS])[0], "<u4").tolist() == model.processor.encode(TEXT_WITH_MARKS)
    assert [word for word in model.words if word.startswith(" zorblatti") and "<" not in word] == [" zorblatti"]


def test_token_files_round_trip(spark, documents, tokenizers, scratch):
    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    manifest = write_token_files(spark, documents, f"{scratch}/ids", file)
    start = 0
    expected = []
    for doc_id, text in sorted((7 * i % 23, text or "") for i, text in enumerate(TEXTS)):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(manifest, f"{scratch}/ids").collect())) == expected
    source = TokenFile(f"{scratch}/ids", manifest.first().file)
    assert len(source.document(expected[5][0])) == expected[5][2]
    with pytest.raises(KeyError):
        source.document(10**6)
    empty = write_token_files(spark, documents.limit(0), f"{scratch}/none", file)
    assert read_token_files(empty, f"{scratch}/none").count() == 0
