"""Ids of unseen words: equal to the library's, at less cost."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest

from cellcast.llm.word_cache import library_cache


def made_up_words(count: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghiklmnoprstuvé", k=pick.randint(4, 14))) + pick.choice(["", "", ".", ","]) for _ in range(count)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_unseen_words_have_the_library_s_ids_at_less_cost(name):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    encode = library_cache(file).encode

    def singly(pieces: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    # Made-up pieces with control characters, odd white space and combining marks.
    parts = [" ", "\n", "\t", "\x01", "a", "É", "́", "12", "'s", ".", "##", "　", "\xa0", "<|endoftext|>", "Σ", "日本"]
    pick = random.Random(3)
    odd = [" x" + "".join(pick.choices(parts, k=pick.randint(0, 6))) for _ in range(3000)]
    assert encode(odd) == singly(odd)
    times = {singly: [], encode: []}
    for seed in range(5):
        pieces = [" " + word for word in made_up_words(20_000, seed)]
        results = []
        for way, took in times.items():
            began = time.process_time()
            results.append(way(pieces))
            took.append(time.process_time() - began)
        assert results[0] == results[1]
    assert min(times[encode]) < 0.9 * min(times[singly])
