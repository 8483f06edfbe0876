"""Token ids against those of the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tidewater.llm.packing import text_encoder

PARTS = [" ", "  ", "\n", " \n", "\t", "\x1c", "\x85", "　", " ", "a", "don't", "'LL", "'s", "12", "²", "é", "漢字", "😀", "<|endoftext|>", "<|", "...", "​", "\x00"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_tokenizers_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, encode, rng = Tokenizer.from_file(path), text_encoder(path), random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(14))) for _ in range(3000)]
    for text in [*texts, "word " * 20_000, "x" * 50_000, " " * 50_000]:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
