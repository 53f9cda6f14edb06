"""Packing against the least possible number of sequences, and whole documents put back."""

import math
import random
from collections import defaultdict
from functools import cache

from vetload.llm.packing import best_fit, document_pieces, pack, pack_sequences, packed_documents


def fewest_bins(lengths, capacity):
    """By trying every subset of the pieces."""
    n = len(lengths)

    @cache
    def fewest(used):
        """Fewest bins and least fill of the last one for the pieces in ``used``."""
        if not used:
            return (1, 0)
        best = (n + 1, 0)
        for i in range(n):
            if used >> i & 1:
                bins, fill = fewest(used ^ 1 << i)
                best = min(best, (bins, fill + lengths[i]) if fill + lengths[i] <= capacity else (bins + 1, lengths[i]))
        return best

    return fewest((1 << n) - 1)[0] if n else 0


def test_fewest_bins_on_small_cases():
    rng = random.Random(9)
    worse = 0
    for _ in range(150):
        lengths = [rng.randint(15, 70) for _ in range(rng.randint(0, 11))]
        bins = pack(lengths, 100)
        assert sorted(n for b in bins for n in b) == sorted(lengths)
        assert all(sum(b) <= 100 for b in bins)
        assert len(bins) == fewest_bins(lengths, 100)
        worse += len(best_fit(lengths, 100)) > len(bins)
    assert worse  # the search does better than best fit


def test_fewest_bins_with_repeated_lengths():
    rng = random.Random(4)
    cases = [[40, 40, 30, 30, 30, 29]] + [rng.choices([40, 30, 29, 21, 35, 50], k=rng.randint(4, 11)) for _ in range(150)]
    for lengths in cases:
        assert len(pack(lengths, 100)) == fewest_bins(tuple(lengths), 100), lengths


def test_many_pieces():
    rng = random.Random(2)
    lengths = [rng.randint(900, 2500) for _ in range(3000)] + [rng.randint(1, 600) for _ in range(2000)]
    assert len(pack(lengths, 4096)) <= math.ceil(sum(lengths) / 4096) + 2


def test_documents_can_be_put_back(spark):
    rng = random.Random(3)
    ids = {i: rng.randbytes(4 * rng.choice([0, 1, 5, 7, 8, 15, 16, 17, 40])) for i in range(60)}
    rows = [(i, x or None, "clash") for i, x in ids.items()]
    tokens = spark.createDataFrame(rows, "doc_id long, ids binary, length string")
    pieces = document_pieces(tokens, capacity=8)
    whole, used = defaultdict(bytes), defaultdict(list)
    for r in sorted(pack_sequences(pieces, capacity=8, shard_pieces=30).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert len(whole[r.doc_id]) == 4 * r.start and len(r.ids) == 4 * r.length
        whole[r.doc_id] += r.ids
        used[r.sequence_id].append((r.offset, r.length))
    assert whole == {i: x + b"\x01\0\0\0" for i, x in ids.items()}
    for spans in used.values():
        ends = [0, *(a + n for a, n in sorted(spans))]
        assert [a for a, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 8
    assert packed_documents(tokens.limit(0)).count() == 0
