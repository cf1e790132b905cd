import math
import random
import struct
import zlib
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from shoptrail.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    build_packing_plan,
    run_sequence_packing,
)
from shoptrail.llm.tokens import tokenizer_file
from tests.llm.support import make_duplicate_rows, documents, make_edge_case_rows, prose
from tests.support import assert_rows, collect_rows

VOCABULARY = "word_bpe_49k.json"


def sequence_lengths(chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def test_each_placement_minimizes_sum_of_squares():
    capacity, rng = 12, random.Random(0)
    packer = SumOfSquaresPacker(capacity)
    used = Counter()

    def compute_cost(sequence_id, length):
        fill_levels = Counter((used + Counter({sequence_id: length})).values())
        return sum(count**2 for level, count in fill_levels.items() if level < capacity)

    for length in rng.choices(range(1, capacity + 1), k=400):
        candidates = [i for i in range(len(used) + 1) if used[i] + length <= capacity]
        sequence_id, offset = packer.place(length)
        assert sequence_id in candidates and offset == used[sequence_id]
        assert compute_cost(sequence_id, length) == min(
            compute_cost(i, length) for i in candidates
        )
        used[sequence_id] += length


def test_chunks_cover_all_token_ids_of_every_row(spark):
    rows = make_edge_case_rows()
    tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    rows += [(1, "a " * 4095), (2, "a " * 4096)]
    expected = []
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), 4096)):
            chunk_tokens = token_ids[start : start + 4096]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk_tokens)}I", *chunk_tokens))
            expected.append((doc_id, chunk_index, start, len(chunk_tokens), checksum))
    chunks = build_packing_plan(documents(spark, rows)).collect()
    assert Counter(chunk[:5] for chunk in chunks) == Counter(expected)
    assert max(sequence_lengths(chunks)) == 4096
    assert build_packing_plan(documents(spark, [])).collect() == []


def test_packing_is_independent_of_input_partitioning(spark):
    df = documents(spark, [(i, prose(i % 90, 1 + i % 9)) for i in range(300)])

    def pack(input_df):
        return pack_documents(
            input_df, tokenizer_file(VOCABULARY), 1, capacity=128, shard_bytes=20_000
        )

    chunks = pack(df).collect()
    assert len({chunk.sequence_id >> 32 for chunk in chunks}) > 2
    assert max(sequence_lengths(chunks)) == 128
    assert_rows(pack(df.repartition(5)), collect_rows(pack(df)))
    sequences = {row.sequence_id: row for row in assemble_sequences(pack(df)).collect()}
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_duplicate_rows_are_distributed_across_shards(spark):
    df = documents(spark, make_duplicate_rows())
    chunks = pack_documents(
        df, tokenizer_file(VOCABULARY), 1, shard_bytes=20_000
    ).collect()
    assert Counter(chunk.doc_id for chunk in chunks) == {800: 300, None: 300}
    assert max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) < 60
    assert max(sequence_lengths(chunks)) <= 4096


def test_sequence_count_is_within_one_percent_of_lower_bound(spark, medium_dir):
    lengths = sequence_lengths(run_sequence_packing(spark, medium_dir).collect())
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 4096)
