"""Token pieces and their sequences: ids equal the tokenizer library's, and packing loses nothing.

All texts are made up for the tests.
"""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from fleetlake.llm import packing
from fleetlake.llm.stored import stored

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None, "", " ", "DON'T stop 'start' it's", "J̌ é İstanbul ΟΔΟΣ'Α ½ ² ﬁ 漢字かな 😀", "<|endoftext|>x <|ENDOFTEXT|>", "a\x1cb\x00c d", "#!?..,", "x" * 3000, "one two, three. " * 3000,
]


def test_sequences_hold_every_document(spark):
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate([*ODD, ODD[3]])], "doc_id long, text string, piece int")
    pieces = stored(packing.token_pieces(docs, WORDS, length=500), "pieces")
    packed = stored(packing.pack(pieces, length=500), "packed")
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 500
    assert sum(map(len, sequences.values())) == sum(r.length for r in packed.collect())

    found = {}
    for r in packed.orderBy("id", "piece").collect():
        assert r.start == r.piece * 500 == len(found.get(r.id, ()))
        found.setdefault(r.id, []).extend(sequences[r.sequence_id][r.offset : r.offset + r.length].tolist())
    library = Tokenizer.from_file(WORDS)
    for i, text in enumerate([*ODD, ODD[3]]):
        assert found[i] == [*library.encode(text or "", add_special_tokens=False).ids, 0], text


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(stored(packing.token_pieces(none, WORDS), "pieces")).count() == 0


def test_long_texts_are_cut_at_blanks():
    text = "ab cd  ef" * 50
    cut = list(packing.parts(text, 20))
    assert "".join(cut) == text and len(cut) > 10 and all(x[0] == " " for x in cut[1:])
    assert list(packing.parts("x" * 100, 20)) == ["x" * 100]


def slow_best_fit(sizes, length, most_open):
    """Best fit by looking at every open sequence."""
    spaces, started, out = {}, 0, []
    for size in sizes:
        fitting = [(left, n) for n, left in spaces.items() if left >= size]
        if fitting:
            n = min(fitting)[1]
        else:
            if len(spaces) == most_open:
                del spaces[min((left, n) for n, left in spaces.items())[1]]
            n, started = started, started + 1
            spaces[n] = length
        out.append(length - spaces[n])
        spaces[n] -= size
        if not spaces[n]:
            del spaces[n]
    return out, started


def test_bitset_finds_the_best_fit():
    draw = random.Random(3)
    for most_open in (1, 4, 50):
        sizes = [draw.randint(1, 100) for _ in range(500)]
        places = packing.packed(sizes, 100, most_open)
        offsets, started = slow_best_fit(sizes, 100, most_open)
        assert [x for _, x in places] == offsets and len({x for x, _ in places}) == started
    sizes = sorted((draw.randint(1, 2048) for _ in range(5000)), reverse=True)
    assert len({x for x, _ in packing.packed(sizes)}) <= 1.03 * sum(sizes) / 2048
