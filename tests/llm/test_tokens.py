import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from shoptrail.llm.tokens import Encoder, tokenizer_file
from tests.llm.support import make_edge_case_rows

UNICODE_SPACES = [
    chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
] + ["\u180e", "\u200b"]
FRAGMENTS = [
    *"abZ19.,!?;:'-é\u0301ΣΑ語😀\x00",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    *[" ", "\n"] * 6,
]


def make_edge_case_texts():
    rng = random.Random(0)
    fragments = FRAGMENTS + UNICODE_SPACES
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(4000)
    ]
    return random_texts + [row[1] for row in make_edge_case_rows(100)]


def encode_unchunked(tokenizer, texts):
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_unchunked_under_low_memory_limit(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text()
    texts = make_edge_case_texts()
    encoder = Encoder(tokenizer_json, memory_bytes=50_000)
    text_array = pa.array(texts)
    batches = [
        encoder.encode(text_array[i : i + 500], 7) for i in range(0, len(texts), 500)
    ]
    assert encoder.works_in_parts
    assert pa.concat_arrays(batches).to_pylist() == encode_unchunked(
        Tokenizer.from_str(tokenizer_json), texts
    )
    assert encoder.encode(pa.array([None, ""]), 7).to_pylist() == [[7], [7]]


def test_boundary_sensitive_tokenizer_falls_back_to_unchunked_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str())
    texts = make_edge_case_texts()[-300:]
    assert not encoder.works_in_parts
    assert encoder.encode(pa.array(texts), 7).to_pylist() == encode_unchunked(
        tokenizer, texts
    )
