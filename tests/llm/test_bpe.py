import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinebias.llm.bpe import BytePairs, decode, encode

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", "Hello world's  best\n\n\tday ", "aaaaaaaaaaaaaaaaaaa aaaaaaa", "été à l'Élysée 12345 ½ ², 漢字かな交じり 🎉🎉👩‍👩‍👧",
         "x<|endoftext|>y <|endoftext|>", "don't I'LL 'sss", "\x1c\x1d\x85\xa0  　a\x00b", "ing" * 3000, " " * 5000 + "a", "ThTheThethingererer"]


@pytest.fixture(scope="module")
def own():
    return BytePairs(FILE, remembered=1000)


def same(own, library, text):
    ids = own.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)[:200]
    assert own.decode(ids) == text


def test_ids_equal_the_tokenizers_library(own):
    library = Tokenizer.from_file(FILE)
    for text in TEXTS:
        same(own, library, text)
    rng = random.Random(1)
    syllables = ["th", "er", "on", "an", "re", "he", "in", "a", "e", "t", "'", " ", "\n", "s", "é", "ß", "1", "ing", "ation", "-", "_", "=", "0", "ll", "­"]
    for _ in range(4000):
        same(own, library, "".join(rng.choices(syllables, k=rng.randrange(1, 60))))
    for _ in range(2000):
        same(own, library, "".join(rng.choices("abcdest", k=40)) + "".join(chr(rng.randrange(32, 0xD7FF)) for _ in range(rng.randrange(12))))


def test_cut_characters_decode_like_the_library(own):
    library = Tokenizer.from_file(FILE)
    ids = library.encode("🎉漢", add_special_tokens=False).ids
    for cut in (ids[:1], ids[1:], ids[::-1]):
        assert own.decode(np.array(cut, "<u4").tobytes()) == library.decode(cut, skip_special_tokens=False)


def test_tables(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "a", 1), (99, None, None), (1, TEXTS[1], 1)], "doc_id LONG, text STRING, ids INT")
    got = sorted(((r.doc_id, r.text) for r in decode(encode(docs, FILE), FILE).collect()), key=str)
    assert got == sorted([*enumerate(TEXTS), (None, "a"), (99, ""), (1, TEXTS[1])], key=str)
    at_once = sorted(((r.doc_id, r.text) for r in encode(docs, FILE, decoded=True).collect()), key=str)
    assert at_once == got
    assert encode(docs.limit(0), FILE).count() == 0
