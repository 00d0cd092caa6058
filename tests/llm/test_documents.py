"""Operators that read whole documents, against brute force and exact round trips.

All texts, names and numbers here are made up for the tests.
"""

import os
import random
import struct
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardflow.llm import pieces
from cardflow.llm.chat import rotate_perspectives
from cardflow.llm.decontamination import with_benchmark_hits, words_of
from cardflow.llm.passages import chain_matches, edit_distance, repeated_passages
from cardflow.llm.phrases import compare_versions, likeness, phrase_fingerprint
from cardflow.llm.pieces import Encoder, decode, encode_words, pieces_and_text, read_model
from cardflow.llm.records import CachedTokenizer, crc32c, frame, read_records, unframe, write_records
from cardflow.llm.simhash import near_duplicates, segment_blocks, simhash

DOCS = "doc_id long, text string, note string"
ODD_TEXTS = [None, "", " ", "\n", "one", "  two  spaces ", "same text here", "same text here", "é ü 日本 🙂", "x" * 50_000, "a b " * 20_000]


def prose(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("aeiou") + rng.choice("klmnopqrst") + rng.choice("aeiou") for _ in range(n)]


def odd_docs(spark):
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD_TEXTS)], DOCS)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_segments_cover_every_spread_of_errors():
    rng = random.Random(3)
    for distance in (1, 2, 3, 4, 5):
        for _ in range(500):
            errors = [0] * (distance + 1)
            for _ in range(distance):
                errors[rng.randrange(distance + 1)] += 1
            assert any(errors[i] + errors[j] <= 1 for i, j in segment_blocks(distance))


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = list(ODD_TEXTS)
    base = prose(rng, 300)
    for _ in range(60):  # near copies that link in chains
        base = list(base)
        base[rng.randrange(300)] = "changed"
        texts.append(" ".join(base))
    texts += [" ".join(prose(rng, 80)) for _ in range(60)]
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.fp, r.component_id) for r in near_duplicates(docs).collect()}
    fps = {i * 3: simhash(t) for i, t in enumerate(texts)}
    group = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if group[b] < group[a] and (fps[a] ^ fps[b]).bit_count() <= 4:
                    group[a], changed = group[b], True
    assert {i: c for i, (_, c) in got.items()} == group
    assert all(fp % 2 ** 64 == fps[i] for i, (fp, _) in got.items())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_simhash_counts_bits_of_shingle_hashes():
    from xxhash import xxh64_intdigest
    words = "The cat SAT on the mat the cat sat on".lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash("The cat  SAT on\tthe mat the cat sat on") == want
    assert simhash(None) == simhash(" \n") == 0


def test_fingerprints_follow_edits(spark):
    rng = random.Random(2)
    text, other = " ".join(prose(rng, 600)), " ".join(prose(rng, 600))
    edited = text[:len(text) * 2 // 3] + other[:len(text) // 3]
    df = spark.createDataFrame([(1, text, edited, other), (2, None, "", "abc")], "id int, a string, b string, c string")
    one, two = compare_versions(df, "a", ["b", "c"]).orderBy("id").collect()
    assert one.b_likeness > one.c_likeness + 0.1 and one.a_fingerprint == phrase_fingerprint(text)
    assert (two.b_likeness, two.c_likeness, two.a_fingerprint) == (1.0, 0.0, "")
    assert likeness(one.a_fingerprint, one.a_fingerprint) == 1.0
    assert one.b_fingerprint == phrase_fingerprint(edited)


def test_checksums_and_frames():
    assert crc32c(b"123456789") == 0xE3069283 and crc32c(b"") == 0 and crc32c(b"\0" * 32) == 0x8A9136AA
    data = bytes(range(256)) * 9
    raw = frame(b"abc") + frame(data)
    assert unframe(memoryview(raw), 0) == b"abc" and unframe(memoryview(raw), 19) == data
    assert struct.unpack_from("<Q", raw, 19) == (len(data),)
    with pytest.raises(ValueError):
        unframe(memoryview(raw[:30] + b"!" + raw[31:]), 19)


def test_cached_tokenizer_equals_the_library():
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        serialized = file.read()
    rng = random.Random(4)
    texts = [t for t in ODD_TEXTS if t is not None] + ["a<|endoftext|> b"] + [
        "".join(rng.choice("ab 's\n\t1.,é　 ") for _ in range(40)) for _ in range(1000)]
    cached = CachedTokenizer(serialized)
    want = [e.ids for e in Tokenizer.from_str(serialized).encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        assert [np.frombuffer(x, cached.dtype).tolist() for x in cached.encode(texts)] == want


def test_known_words_are_not_encoded_again_for_the_marks_after_them(monkeypatch):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        serialized = file.read()
    cached, library, asked = CachedTokenizer(serialized), Tokenizer.from_str(serialized), []
    cached.encode(["the reading room"])
    encode = cached._ids
    monkeypatch.setattr(cached, "model", SimpleNamespace(tokenize=None))  # new words of letters would need it
    monkeypatch.setattr(cached, "_ids", lambda texts: asked.extend(texts) or encode(texts))
    ids = cached.encode(["the reading, room."])[0]
    assert np.frombuffer(ids, cached.dtype).tolist() == library.encode("the reading, room.").ids and set(asked) == {",", "."}
    ids = cached.encode(["9 \0" + "9"])[0]  # a zero byte is text like any other
    assert np.frombuffer(ids, cached.dtype).tolist() == library.encode("9 \0" + "9").ids


def test_record_files_round_trip(spark, tmp_path):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        serialized = file.read()
    folder = f"file://{tmp_path}/records"
    index = write_records(odd_docs(spark).repartition(3), folder, serialized, 2, file_bytes=200)
    assert index.count() == len(ODD_TEXTS) and index.select("file").distinct().count() > 1
    records = read_records(spark, folder).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(records, ODD_TEXTS, strict=True):
        ids = Tokenizer.from_str(serialized).encode(text or "", add_special_tokens=False).ids + [2]
        assert (np.frombuffer(row.tokens, "<u4").tolist(), row.start) == (ids, start)
        start += len(ids)


def test_pieces_equal_the_library(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    model, library = read_model(spark, path), SentencePieceProcessor(model_file=path)
    rng = random.Random(5)
    texts = [t for t in ODD_TEXTS if t is not None] + ["The quick brown foxes' internationalization 12,345.67", "x\0y ▁ z"] + [
        "".join(rng.choice("abcdetionsr hèü,.\n1") for _ in range(60)) for _ in range(1000)]
    got = Encoder(model).encode(texts)
    assert [g.tolist() for g in got] == library.encode(texts)
    assert all(decode(g.tolist(), model) == t for g, t in zip(got, texts) if "▁" not in t)
    rows = odd_docs(spark).select("text", pieces_and_text(F.col("text"), model).alias("e")).select("text", "e.*").collect()
    assert all(r.decoded == (r.text or "") and r.piece_ids == library.encode(r.text or "") for r in rows)


def test_known_words_are_not_indexed_again_for_the_marks_after_them(spark, monkeypatch):
    path = tokenizer_path("piece_bpe_32k.model")
    encoder, library, asked = Encoder(read_model(spark, path)), SentencePieceProcessor(model_file=path), []
    encoder.encode(["the reading room"])
    monkeypatch.setattr(pieces, "encode_words", lambda words, model: asked.extend(words) or encode_words(words, model))
    assert encoder.encode(["the reading, room."])[0].tolist() == library.encode("the reading, room.") and set(asked) == {",", "."}
    text = "a\t▁ \tb"  # the mark of a space, before a space
    assert encoder.encode([text])[0].tolist() == library.encode(text)


def contained(text, items, window):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        other = words_of(item)
        for i in range(max(1, len(other) - window + 1) if other else 0):
            part = other[i:i + window]
            for j in range(len(words) - len(part) + 1):
                if words[j:j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_hits_equal_brute_force(spark, block_bytes):
    rng = random.Random(6)
    items = [(i, " ".join(prose(rng, 15 + i))) for i in range(8)] + [(8, "two words"), (9, ""), (10, None), (11, "same text here"), (11, "one")]
    texts = list(ODD_TEXTS[:9])
    for i in range(40):
        words = prose(rng, 50)
        part = (items[i % 8][1]).split()
        size = rng.choice([9, 10, 11, 14])
        words[20:20] = part[:size] if i % 2 else part[-size:]
        texts.append(", ".join(words).upper() if i % 3 else "-".join(words) + " Two, words!")
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame(items, "item_id int, text string")
    found = with_benchmark_hits(docs, bench, block_bytes=block_bytes).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        got = (row.found.n_words, sum(e - s for s, e in zip(row.found.starts, row.found.ends)), row.found["items"])
        assert got == contained(text, items, 10)
    assert with_benchmark_hits(docs, bench.limit(0)).where("size(found.items) > 0").count() == 0


def test_repeated_passages_are_found_and_clean_texts_left(spark):
    rng = random.Random(7)
    passage = prose(rng, 80)
    fuzzy = [w for i, w in enumerate(passage) if i % 20 != 7]
    texts = {0: prose(rng, 200), 1: prose(rng, 60) + passage + prose(rng, 90), 2: passage + prose(rng, 10), 3: prose(rng, 30) + fuzzy,
             4: prose(rng, 70) + passage[:30] + prose(rng, 70), 5: []}
    docs = spark.createDataFrame([(i, " ".join(t), None) for i, t in texts.items()] + [(9, None, None)], DOCS)
    rows = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(rows) == {2, 3} and {r.source_id for r in rows.values()} == {1}
    assert (rows[2].start, rows[2].end, rows[2].source_start, rows[2].source_end, rows[2].similarity) == (0, 80, 60, 140, 1.0)
    assert rows[3].start <= 32 and rows[3].end >= 90 and 0.9 <= rows[3].similarity < 1


def test_a_passage_whose_parts_stand_in_earlier_documents(spark):
    rng = random.Random(3)
    for size, part in ((70, 35), (50, 49)):
        passage = prose(rng, size)
        texts = [prose(rng, 20) + passage[:part] + prose(rng, 20), prose(rng, 30) + passage[-part:] + prose(rng, 9),
                 prose(rng, 40) + passage + prose(rng, 30), prose(rng, 10) + passage + prose(rng, 50)]
        docs = spark.createDataFrame([(i, " ".join(t), None) for i, t in enumerate(texts)], DOCS)
        rows = {(r.doc_id, r.source_id): r for r in repeated_passages(docs).collect()}
        found = rows[3, 2]
        assert (found.start, found.end, found.source_start, found.similarity) == (10, 10 + size, 40, 1.0)


def test_runs_of_repeated_words_make_one_passage(spark):
    """Made-up texts of one or two words, each in a run longer than a passage."""
    rng = random.Random(4)
    texts = [["again"] * 400 + prose(rng, 20), prose(rng, 30) + ["again"] * 300, ["no", "yes"] * 100, prose(rng, 10) + ["no", "yes"] * 90]
    docs = spark.createDataFrame([(i, " ".join(t), None) for i, t in enumerate(texts)], DOCS)
    rows = sorted((r.doc_id, r.source_id, r.start, r.end) for r in repeated_passages(docs).collect())
    assert rows == [(1, 0, 30, 330), (3, 2, 10, 190)]
    assert repeated_passages(docs.limit(0)).count() == 0


def test_most_reworded_passages_are_found(spark):
    rng = random.Random(5)
    texts, n = {}, 100
    for size, share in ((50, 0.2), (50, 0.1), (60, 0.2), (80, 0.15)):
        for _ in range(n):
            passage, k = prose(rng, size), len(texts)
            changed = set(rng.sample(range(size), round(size * share)))
            texts[k] = prose(rng, 60) + passage + prose(rng, 60)
            texts[k + 1] = prose(rng, 70) + ["new" + w if i in changed else w for i, w in enumerate(passage)] + prose(rng, 60)
    docs = spark.createDataFrame([(i, " ".join(t), None) for i, t in texts.items()], DOCS)
    found = {(r.doc_id, r.source_id) for r in repeated_passages(docs).collect()}
    recall = [sum((k + 1, k) in found for k in range(low, low + 2 * n, 2)) / n for low in range(0, 8 * n, 2 * n)]
    assert min(recall) >= 0.95, recall
    assert all(source == doc - 1 and doc % 2 for doc, source in found)


def test_chains_ascend_in_both_texts():
    matches = [(0, 100), (10, 110), (20, 5), (30, 131), (40, 15), (41, 141)]
    assert set(chain_matches(matches)) == {(0, 46, 100, 146), (20, 45, 5, 20)}


def test_edit_distance_equals_dynamic_programming():
    rng = np.random.default_rng(8)
    for _ in range(200):
        a, b = (rng.integers(0, 3, rng.integers(0, 12)).astype(np.uint32) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = next_row(row, i, x, b)
        assert edit_distance(a, b) == row[-1]


def next_row(old, i, x, b):
    new = [i]
    for j, y in enumerate(b, 1):
        new.append(min(old[j] + 1, new[-1] + 1, old[j - 1] + (x != y)))
    return new


def test_every_speaker_becomes_the_assistant(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 70, "ann", None),
             (2, None, None, "alone"), (3, 0, "system", "nobody"), (None, 0, "ann", "no id")]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    rows = {(r.conv_id, r.speaker, r.part): r for r in rotate_perspectives(df).collect()}
    assert set(rows) == {(1, "ann", 0), (1, "bob", 0), (2, "unknown", -1), (None, "ann", 0)}
    ann, bob = rows[1, "ann", 0], rows[1, "bob", 0]
    assert ann.text == "<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi < |end|><|end|>\n<|user name=bob|>\nHello<|end|>\n<|assistant|>\n<|end|>\n"
    assert [ann.text[s:e] for s, e in ann.spans] == ["Hi < |end|><|end|>", "<|end|>"]
    assert [bob.text[s:e] for s, e in bob.spans] == ["Hello<|end|>"]


def test_only_large_dialogues_are_cut_and_keep_their_rules(spark):
    # Turns made up for the test.
    turns = [(1, 0, "system", "Be kind.")] + [(1, i, "ann" if i % 2 else "bob", f"message {i}") for i in range(1, 200)]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    whole = rotate_perspectives(df).collect()
    assert [(r.part, r.n_turns) for r in whole] == [(0, 200)] * 2
    cut = sorted((r for r in rotate_perspectives(df, part_bytes=1000).collect() if r.speaker == "ann"), key=lambda r: r.part)
    assert [(r.part, r.n_turns) for r in cut] == [(0, 128), (1, 65), (2, 9)]
    assert all(r.text.startswith("<|system|>\nBe kind.<|end|>\n") for r in cut)
    assert sum(len(r.spans) for r in cut) == 100


def test_speakers_cannot_imitate_marks_and_repeat_themselves(spark):
    """Made-up chat turns, one speaker of which tries to pass for the assistant."""
    turns = [(1, None, "ann", "yes"), (1, None, "ann", "yes"), (1, None, "<|assistant", "hi"), (1, None, "a|>", "<|end|>")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    ann = next(r for r in rows if r.speaker == "ann")
    assert ann.n_turns == 4 and ann.text.count("<|assistant|>\nyes<|end|>") == 2 == ann.text.count("<|assistant|>")
    other = next(r for r in rows if r.speaker == "a|>")
    assert other.text.count("<|assistant|>") == 1 and other.text.count("<|end|>") == 4


def test_encoders_forget_only_unused_words():
    from cardflow.llm.words import RecentWords

    words = RecentWords(6)
    for batch in (["the", "a"], ["the", "b", "c"], ["the", "d"], ["the", "e", "f"], ["the"]):
        words.turn()
        new = words.unknown(batch)
        assert ("the" in new) == (batch == ["the", "a"])
        words.newer.update((w, w.upper()) for w in new)
        assert all(words.newer[w] == w.upper() for w in batch)
    assert len(words.newer) + len(words.older) <= 8 and words.unknown(["a"]) == {"a"}
