"""Token ids against the tokenizer itself, packing, and binary round trips."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from botsieve.llm import packing, token_store
from botsieve.llm.tokens import TextEncoder, vocabulary_path
from tests.llm.samples import documents, texts

VOCABULARIES = [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)]
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
ENCODERS = [TextEncoder(vocabulary_path(x), y) for x, y in VOCABULARIES] if "TOKENIZER_DIR" in os.environ else []
TOKENIZERS = [Tokenizer.from_file(vocabulary_path(x)) for x, _ in VOCABULARIES] if "TOKENIZER_DIR" in os.environ else []


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="aBéÖß1 \n\t\xa0　́.,!*'sİ<|>中…", max_size=30), max_size=4))
def test_ids_are_those_of_whole_texts(found):
    for encoder, whole in zip(ENCODERS, TOKENIZERS, strict=True):
        want = [np.array(x.ids, "<u4").tobytes() for x in whole.encode_batch(found, add_special_tokens=False)]
        assert encoder.encode(found) == want


def test_ids_of_odd_texts():
    found = ["x<|endoftext|>", "<|startoftext|> A<|endoftext|>", "<|ENDOFTEXT|>", "İ! ẞ. Ω, Σς?", "Ça ÀÉß ŒUVRE ǅ. it's IT'S", "ÿÿ aª º 1² x\x85y", "<|endoftext", *[x or "" for x in texts()]]
    for encoder, whole in zip(ENCODERS, TOKENIZERS, strict=True):
        assert encoder.encode(found) == [np.array(x.ids, "<u4").tobytes() for x in whole.encode_batch(found, add_special_tokens=False)]


def test_full_cache_goes_on_with_new_words():
    for (name, keeps_blanks), whole in zip(VOCABULARIES, ENCODERS, strict=True):
        small = TextEncoder(vocabulary_path(name), keeps_blanks, 50)
        for k in range(20):
            own = " ".join(f"word{k}x{j}." for j in range(15))
            assert small.encode([own, "the"]) == whole.encode([own, "the"])
            assert any(f"word{k}x14".encode() in x for x in small.cache) and len(small.cache) <= 50


def test_packing_gives_every_token_one_place(spark):
    found = packing.pack_documents(documents(spark), vocabulary_path("word_bpe_49k.json"), 256).toPandas()
    sizes = [len(x) // 4 + 1 for x in ENCODERS[0].encode([x or "" for x in texts()])]
    assert found.groupby("doc_id").length.sum().tolist() == sizes
    assert found.groupby("doc_id").piece.nunique().tolist() == [-(-x // 256) for x in sizes]
    ordered = found.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert ordered.groupby("sequence_id").length.sum().max() <= 256


@pytest.mark.parametrize("seed", range(5))
def test_plan_is_near_the_bound(seed):
    pick = np.random.default_rng(seed)
    lengths = np.clip(pick.lognormal(5.5, 1.2, 20_000).astype(int) + 1, 1, 2048)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
    plan = packing.plan_packing(counts)
    used = 0
    for length, runs in plan.groupby("length"):
        ends = [*runs["rank"][1:], counts[length]]
        used = max(used, *(runs["sequence"] + ends - runs["rank"]))
    assert used <= 1.01 * lengths.sum() / 2048 + 1


def test_thirds_are_not_rounded_apart():
    assert packing.plan_packing({683: 300, 682: 600, 1365: 300}).sequence.max() < 620


def test_token_files_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "CHUNK_TOKENS", 100)
    path = str(tmp_path / "tokens")
    token_store.write_tokens(documents(spark), vocabulary_path("byte_bpe_50k.json"), path, shards=3)
    found = sorted(token_store.read_tokens(spark, path).collect())
    want = [x + b"\0\0\0\0" for x in ENCODERS[1].encode([x or "" for x in texts()])]
    assert [bytes(r["ids"]) for r in found] == want
    assert [r["start"] for r in found] == np.cumsum([0, *(len(x) // 4 for x in want[:-1])]).tolist()


def test_blocks_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1000, np.uint32).tobytes()
    assert token_store.decode_blocks(token_store.encode_blocks(ids, 64)) == ids
    assert token_store.decode_blocks(token_store.encode_blocks(b"")) == b""
