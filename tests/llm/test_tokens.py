"""Token ids, token files and packed sequences against whole texts encoded one by one."""

import functools
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtside.llm import packing, token_files
from courtside.llm.token_codes import TokenFile, encode_file
from courtside.llm.tokens import TextEncoder

ODD_TEXTS = ["", None, " ", "a  b", "a   b c", " a", "a ", "a \nb", "a\n b\n\n c", "\t a", "\n",
             "x's 'tis the', don't. '!'s", "é ́x", "a b  c", "İx, ẞ",
             "<|endoftext|> a<|endoftext|>", "1,2 3. ²!", "foo!! bar?' ''s a.b.c, d-e-",
             "word " * 3000, "x" * 5000]


@pytest.fixture(params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_file(request, tokenizers_dir):
    return os.path.join(tokenizers_dir, request.param)


@functools.cache
def library_tokenizer(file, plain_controls=False):
    tokenizer = Tokenizer.from_file(file)
    if plain_controls:
        tokenizer.encode_special_tokens = True
    return tokenizer


cached_encoder = functools.cache(TextEncoder)


def expected_ids(file, texts, plain_controls=False):
    tokenizer = library_tokenizer(file, plain_controls)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


def split_ids(encoder, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    return [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]


@pytest.mark.parametrize("plain_controls", [False, True])
def test_odd_texts_encode_as_a_whole_text_does(tokenizer_file, plain_controls):
    encoder = TextEncoder(tokenizer_file, most_words=20, plain_controls=plain_controls)
    for _ in range(2):
        assert split_ids(encoder, ODD_TEXTS) == expected_ids(tokenizer_file, ODD_TEXTS,
                                                             plain_controls)


def test_words_that_come_back_are_kept_when_rare_ones_are_forgotten(tokenizer_file, monkeypatch):
    encoder = TextEncoder(tokenizer_file, most_words=20)
    split_ids(encoder, ["common words " + " ".join(f"rare{i}" for i in range(30))])
    learned = []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn",
                        lambda words, known: (learned.extend(words), learn(words, known)))
    texts = ["common words come back"]
    assert split_ids(encoder, texts) == expected_ids(tokenizer_file, texts)
    assert "words" not in learned and "back" in learned
    assert len(encoder.inner.entry) < 20


def test_a_control_token_inside_a_text_has_its_own_id(tokenizer_file):
    end = Tokenizer.from_file(tokenizer_file).token_to_id("<|endoftext|>")
    texts = ["one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|>."]
    for ids in split_ids(TextEncoder(tokenizer_file), texts):
        assert ids.count(end) == 1


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("ab'sTé́İ \n\t,.!1² 漢"), max_size=24),
                      min_size=1, max_size=5))
def test_any_text_encodes_as_a_whole_text_does(texts):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        file = os.path.join(os.environ["TOKENIZER_DIR"], name)
        assert split_ids(cached_encoder(file), texts) == expected_ids(file, texts)


@settings(max_examples=60, deadline=None)
@given(docs=st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=40),
                     max_size=12), repeat=st.integers(1, 60))
def test_every_token_is_found_by_its_position(docs, repeat):
    docs = docs * repeat
    ids = np.array([x for d in docs for x in d], dtype="<u4")
    file = TokenFile(encode_file(np.arange(len(docs), dtype=np.int64),
                                 np.array([len(d) for d in docs], dtype=np.int64), ids))
    assert [x.tolist() for _, _, x in file.documents()] == docs
    for position in range(0, len(ids), max(1, len(ids) // 50)):
        assert file.token(position) == ids[position]
        assert file.slice(position, len(ids)).tolist() == ids[position:].tolist()


def test_token_files_give_back_all_documents_in_order(spark, shared_folder, tokenizer_file):
    # Made-up ids: unordered, one missing, one used twice.
    ids = [5, 3, None, 9, 3, *range(100, 100 + len(ODD_TEXTS) - 5)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, ODD_TEXTS)],
                                 "doc_id long, text string, start int")
    token_files.write_tokens(docs, f"file://{shared_folder}/t", tokenizer_file, tokens_per_file=900)
    rows = token_files.read_tokens(spark, f"file://{shared_folder}/t").collect()
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(ids, key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    expected = sorted((i is not None, i, x) for i, x in
                      zip(ids, expected_ids(tokenizer_file, ODD_TEXTS)) if i != 3 and i is not None)
    assert [(True, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows
            if r.doc_id not in (3, None)] == expected


def test_an_empty_table_gives_empty_token_files(spark, shared_folder, tokenizer_file):
    none = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(none, f"file://{shared_folder}/t", tokenizer_file)
    assert token_files.read_tokens(spark, f"file://{shared_folder}/t").count() == 0
    assert packing.packed(none, tokenizer_file).count() == 0


@settings(max_examples=200, deadline=None)
@given(lengths=st.lists(st.integers(1, 70), min_size=1, max_size=60))
def test_pieces_cover_every_document_and_fill_the_sequences(lengths):
    pieces = packing.place(lengths, 16)
    by_doc, by_sequence = {}, {}
    for doc, start, length, sequence, offset in pieces:
        assert length > 0
        by_doc.setdefault(doc, []).append((start, length))
        by_sequence.setdefault(sequence, []).append((offset, length))
    for found, sizes in ((by_doc, dict(enumerate(lengths))), (by_sequence, None)):
        for key, spans in found.items():
            end = 0
            for start, length in sorted(spans):
                assert start == end
                end += length
            assert end == sizes[key] if sizes else end <= 16
    assert len(by_sequence) == -(-sum(lengths) // 16)


def test_packing_balances_the_cost_of_sequences():
    pieces = packing.place([900] * 20 + [100] * 40 + [10] * 200, 2048)
    cost = {}
    for _, _, length, sequence, _ in pieces:
        cost[sequence] = cost.get(sequence, 0) + length + length ** 2 / packing.ATTENTION_SPAN
    full = sorted(cost.values())[1:]
    assert max(full) < 1.35 * min(full)


def test_packed_pieces_hold_the_documents_tokens(spark, tokenizer_file):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    rows = packing.packed(docs.repartition(3), tokenizer_file, capacity=256).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.length == len(r.ids) // 4
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert [found[i] for i in range(len(ODD_TEXTS))] == expected_ids(tokenizer_file, ODD_TEXTS)
    assert all(r.doc_tokens == len(found[r.doc_id]) for r in rows)
