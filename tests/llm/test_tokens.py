"""Segmentation against the tokenizer library, with the vocabulary read as one with unigram scores."""

from array import array

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from shardline.llm import segmentation, token_counts, word_paths
from shardline.llm.pieces import Segmenter, Vocabulary, default_model

TEXTS = ["", "a", "the the", "  two  spaces ", "héllo 日本 \n\n x\t", "don't. (stop), 3.14!", "anonthat erhere's ofthe re-entry", "ab²c x", "\n"]


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """The library takes its own search only for unigram models; its floats need scores of moderate size."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(default_model(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        piece.score = max(piece.score, -40_000)
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_segmentations_equal_the_library(unigram):
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=unigram), Vocabulary.load(unigram)
    one, three = Segmenter(vocabulary), Segmenter(vocabulary, 3)
    score = lambda ids: sum(library.get_score(int(i)) for i in ids)
    for text in TEXTS:
        ids = list(library.encode(text))
        assert list(array("i", one.encode(text)[0][1])) == ids
        assert one.count(text) == len(ids)
        if text.isascii() and text.strip():
            best = three.encode(text)
            assert [s for s, _ in best] == sorted((s for s, _ in best), reverse=True)
            if "\n" not in text:
                assert [score(array("i", path)) for _, path in best] == [score(path) for path in library.nbest_encode(text, nbest_size=3)]


def listed(paths, row):
    return [(score, paths.ids[start:start + size].tolist()) for score, start, size in zip(paths.score[row], paths.start[row], paths.size[row]) if size]


@pytest.mark.parametrize("best", [1, 2, 4])
def test_words_searched_together_equal_words_searched_alone(best):
    segmenter = Segmenter(Vocabulary.load(default_model()), best)
    words = ["▁aaaaaaaa", "a", "▁日本", "\0x\0", "▁" * 5, "▁strawberries", "ab²c", "x" * 64, "é" * 65, "▁anonthaterheres", "1999"]
    together = segmenter.search(words)
    assert [listed(together, row) for row in range(len(words))] == [segmenter.paths(word) for word in words]


def test_new_words_are_searched_in_one_go_and_only_once(monkeypatch):
    segmenter, searched = Segmenter(Vocabulary.load(default_model()), 2), []
    search = segmenter.table.search
    monkeypatch.setattr(segmenter.table, "search", lambda words: searched.append(words) or search(words))
    segmenter.encode_all(["one two", "two three one", ""])
    segmenter.encode_all(["three two"])
    assert searched == [["▁one", "▁two", "▁three"]]


def test_a_full_table_keeps_the_words_used_last(monkeypatch):
    segmenter = Segmenter(Vocabulary.load(default_model()), 2)
    texts = [f"common word{i} 日{i} common" for i in range(60)]
    expected = [segmenter.encode(text) for text in texts]
    monkeypatch.setattr(word_paths, "REMEMBERED_CHARACTERS", 40)
    for text, paths in zip(texts, expected):
        assert segmenter.encode(text) == paths
        assert "▁common" in segmenter.table.rows and len(segmenter.table.rows) < 20
        assert np.array_equal(segmenter.table.length, [len(word) for word in segmenter.table.rows])


def test_documents_round_trip_and_counts_agree(spark):
    vocabulary = Vocabulary.load(default_model())
    rows = [*enumerate(TEXTS), (99, None), (None, "no key"), (100, "long" * 30_000 + " x" * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    encoded = segmentation.encode_documents(docs, vocabulary, best=2)
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary).collect()}
    assert {r.doc_id: r.n_pieces for r in encoded.collect()} == counts
    for place in ("0", "size(segmentations) - 1"):
        decoded = segmentation.decode_documents(encoded.selectExpr("doc_id", f"segmentations[{place}].ids as ids"), vocabulary)
        assert {r.doc_id: r.text for r in decoded.collect()} == {key: text or "" for key, text in rows}


def test_null_ids_give_a_null_text():
    segmenter = Segmenter(Vocabulary.load(default_model()))
    ids = np.frombuffer(segmenter.encode(" an é日")[0][1], np.int32).tolist()
    lists = pa.array([[1], ids, None, [], ids], pa.list_(pa.int32()))
    assert segmenter.decode_all(lists[1:]) == [" an é日", None, "", " an é日"]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert segmentation.encode_documents(docs, Vocabulary.load(default_model())).count() == 0
