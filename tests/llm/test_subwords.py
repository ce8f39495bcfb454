"""Tests that batched BPE encoding produces the same token IDs as the reference tokenizer."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, random_texts
from tillwatch.llm.subwords import Encoder

BATCHES = {
    "runs of equal letters": random_texts(["a", "a", "o", "e", "l", " "], 500, 60),
    "several scripts": random_texts([*"thesingÄéßłΩωЖж \n.", "tion", "ing"], 500, 40),
    "punctuation after words": random_texts(
        [*"a1äß×÷—' .,\")#$%&*", "'s", "ll"], 1000, 12
    ),
    "one word": ["word"],
    "no word": ["12,5 !!"],
    "nothing": [""],
    "odd texts": EDGE_CASE_TEXTS[1:],
}


@pytest.mark.parametrize("name", BATCHES)
def test_token_ids_match_reference_with_cold_and_warm_cache(vocabulary, encode, name):
    encoder = Encoder(Path(vocabulary).read_bytes())
    texts = BATCHES[name]
    expected = list(map(encode, texts))
    for _ in range(2):
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected
