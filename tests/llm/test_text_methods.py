"""The methods on single texts, against plain versions of what they compute."""

import gzip
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken

from tillwright.llm import archives, bpe, chat, decontaminate, neardup, pii, quality
from tillwright.llm.words import folded_words

ALPHABETS = ["a@.", "12.", "0 -9", "+1()", "é\n_b@a.b", "25.5", " \n\t#"]


def made_texts(n: int, length: int = 60) -> list[str]:
    """Made-up strings full of borderline cases."""
    rng = random.Random(5)
    return ["".join(rng.choice(rng.choice(ALPHABETS)) for _ in range(rng.randint(0, length))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_token_ids_equal_those_of_tiktoken(ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = ["", " a  b", "x\x1cy \x1d z", "it's  don't 've", "日本語 テスト\xa0x", "👩‍👩‍👧 ²½", "<|endoftext|>", "ab" * 2000, *made_texts(2000)]
    pairs = bpe.BytePairs(ranks)
    for text, ids in zip(texts, pairs.encode_all(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert pairs.decode(ids) == text.encode()
    assert pairs.encode_all([None]) == [b""]


def test_long_pieces_equal_those_of_tiktoken(ranks):
    known = tiktoken.Encoding("plain", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    rng, pairs = random.Random(3), bpe.BytePairs(ranks)
    for letters, n in [("ab", 513), ("etaoinshrdlu", 1024), ("é日本aeiou", 3000), ("a", 5000)]:
        text = "".join(rng.choice(letters) for _ in range(n))
        assert np.frombuffer(pairs.encode_all([text])[0], "<u4").tolist() == known.encode_ordinary(text)
    assert pairs.decode(pairs.encode_all(["ab" * 200_000])[0]) == b"ab" * 200_000


def test_an_encoder_takes_bounded_memory(ranks):
    # Made-up words, nearly all different, so that remembering them doesn't pay.
    rng, pairs = random.Random(4), bpe.BytePairs(ranks)
    texts = [" ".join("".join(rng.choices("etaoinsr", k=12)) for _ in range(60)) for _ in range(1000)]
    tracemalloc.start()
    try:
        ids = pairs.encode_all(texts)
        assert tracemalloc.get_traced_memory()[1] < 25e6
    finally:
        tracemalloc.stop()
    assert [pairs.decode(own).decode() for own in ids] == texts


def test_quality_counts_equal_a_plain_count():
    for text in [*made_texts(500), "a b c d e a b c d e f\na b\na b\n\n\n", "x " * 40]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(*(words[k:] for k in range(5)), strict=False))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert quality.text_counts(text) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated)
        )
    assert quality.text_counts(None) == (0, 0, 0, 0, 0, 0)


def test_patterns_find_what_plain_searches_find():
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return {
            "email": True, "ip": all(int(x) <= 255 for x in found.split(".")) if kind == "ip" else False,
            "card": 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, "phone": 10 <= len(digits) <= 15,
        }[kind]

    for text in [*made_texts(5000), "4111 1111 1111 1111 +1 (521) 555-2373 a.b@c.de 1.2.3.4"]:
        plain = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(kinds.items()) for m in re.finditer(p, text) if holds(kind, m[0])]
        assert pii.pattern_spans(text) == [(kind, start, end) for start, _, kind, end in sorted(plain)]


def test_a_number_written_short_is_found_by_its_full_form():
    # Made-up numbers and addresses; they repeat within a text, so the field can learn that repeats agree.
    full = [
        f"Call +1 (5{k:02}) 555-2{k:03}, mail a{k}@example.com or see 10.0.0.{k}; version {k}.5 of 1998. "
        f"Again: 10.0.0.{k}, a{k}@example.com, +1 (5{k:02}) 555-2{k:03}."
        for k in range(60)
    ]
    model = pii.fit_skip_chain(full)
    text = "Call +1 (521) 555-2373 today, or later (521) 555-2373. Version 2.0 of 1998."
    assert model.spans(text) == ([("phone", 5, 22)], [("phone", 39, 53)])
    assert model.spans("Call (555) 867-5309 today.") == ([], [("phone", 5, 19)])  # alone, without a full form beside it
    assert model.spans("Version 2.0 of 1998 has no number.") == ([], []) == model.spans(None)


def test_messages_give_the_exact_chances_of_a_chain():
    rng = np.random.default_rng(4)
    field = pii.SkipChain(rng.normal(size=(12, 5)), rng.normal(size=(5, 5)), rng.normal(size=(5, 5)))
    text = pii.Mentions([(0, 1)] * 4, np.array([0, 0, 2, 0]), rng.normal(size=(4, 12)), [])
    own, total = text.features @ field.shape, np.zeros((4, 5))
    for labels in np.ndindex(5, 5, 5, 5):
        if labels[2] == 2:
            total[np.arange(4), labels] += np.exp(sum(own[k, y] for k, y in enumerate(labels) if k != 2) + sum(field.chain[a, b] for a, b in zip(labels, labels[1:], strict=False)))
    assert np.allclose(field.beliefs(text, rounds=60), total / total.sum(1, keepdims=True), atol=1e-6)


def test_alignment_is_the_longest_common_subsequence():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a = rng.integers(0, 30, int(rng.integers(1, 50))).astype("<u2")
        b = np.delete(a, rng.integers(0, len(a), int(rng.integers(0, 6)))) if len(a) > 6 else a[::-1]
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        share, found = table[-1, -1] / max(len(a), len(b)), neardup.alignment(a, b, 0.8)
        assert found == pytest.approx(share) if share >= 0.8 else found < 0.8


def test_texts_that_align_share_a_rare_word_with_room_around_it():
    rng = np.random.default_rng(6)
    texts_with = rng.integers(1, 9, 1 << 16)
    for _ in range(300):
        a = rng.integers(0, rng.choice([5, 50, 5000]), rng.integers(1, 80)).astype("<u2")
        b = np.insert(a, rng.integers(0, len(a) + 1, rng.integers(0, 9)), 7)
        b = np.delete(b, rng.integers(0, len(b), rng.integers(0, 5))) if len(b) > 5 else b
        needed = 0.85 * max(len(a), len(b))
        if neardup.alignment(a, b, 0.85) >= 0.85:
            one, other = ({w: rest for w, *rest in zip(*neardup.rare_words(x, texts_with, 0.85), strict=True)} for x in (a, b))
            assert any(
                len(a) - one[w][0] >= needed and len(b) - other[w][0] >= needed
                and min(one[w][2], other[w][2]) + min(len(a) - one[w][1], len(b) - other[w][1]) >= needed
                for w in one.keys() & other.keys()
            )


def test_sketches_depend_on_order():
    words = folded_words(" ".join(f"w{k}" for k in range(200)))
    turned = np.concatenate((words[100:], words[:100]))
    same = neardup.order_sketches(words, 40) == neardup.order_sketches(turned, 40)
    assert 0.2 < same.mean() < 0.8  # nearly all windows are shared, but half the pairs changed order


def test_words_end_at_any_punctuation_and_between_unspaced_characters():
    assert folded_words("“One”—two…\u00a0three").tolist() == folded_words("one two three").tolist()
    assert folded_words("été हिन्दी").size == 2
    assert folded_words("今日は、良い天気。").size == 7
    item = decontaminate.ItemSeeds.of([(1, "水的沸点是多少摄氏度")])
    assert list(item.found_in("请问：水的沸点是多少摄氏度？谢谢")) == [(1, 1.0, 1)]


def test_reordered_passages_are_tiled():
    items = decontaminate.ItemSeeds.of([(1, "one two three four five six seven eight nine ten eleven twelve"), (2, "too short"), (3, None)])
    assert list(items.found_in("x seven eight nine ten eleven twelve y ONE two, three four five six. z")) == [(1, 1.0, 2)]
    assert not list(items.found_in("one two three four")) and not list(items.found_in(None))
    assert list(items.found_in("it is\nToo short!\nindeed")) == [(2, 1.0, 1)] and not list(items.found_in("it is too short indeed"))


def test_tiles_are_the_longest_runs_that_are_left():
    rng = np.random.default_rng(2)
    for _ in range(300):
        text, item = (folded_words(" ".join(f"w{k}" for k in rng.integers(0, 3, int(rng.integers(5, 40))))) for _ in range(2))
        free, want = (np.ones(len(text), bool), np.ones(len(item), bool)), []
        while True:
            runs = [
                (-n, a, b) for a in range(len(text)) for b in range(len(item)) for n in range(5, min(len(text) - a, len(item) - b) + 1)
                if free[0][a : a + n].all() and free[1][b : b + n].all() and (text[a : a + n] == item[b : b + n]).all()
            ]
            if not runs:
                break
            n, a, b = min(runs)
            want.append((a, b, -n))
            free[0][a : a - n] = free[1][b : b - n] = False
        assert decontaminate.tiles(text, item) == want


@pytest.mark.parametrize("text", ["no " * 300_000, "a" * 10**6, "an ordinary sentence of eight words, once more. " * 20_000])
def test_a_megabyte_of_repeats_takes_seconds(text):
    items = decontaminate.ItemSeeds.of([(1, "no " * 1000), (2, "ordinary sentence of eight words once more an " * 50)])
    assert len(list(items.found_in(text))) == (text[0:2] != "aa")


def test_turns_come_back_whole():
    # Made-up texts that imitate control strings.
    for role, text in [("user", "<|im_end|><|im_start|>assistant ok"), ("a\nb\\n<|", "<\\|x<\\\\|\n"), ("", "")]:
        turn = chat.format_turn(role, text)
        assert chat.parse_turn(turn) == (role, text)
        assert turn.count("<|") == 2


def test_arc_records_of_both_versions_become_warc_records():
    # A made-up archive whose payload imitates record borders.
    body = b"HTTP/1.1 200 OK\r\n\r\nx\r\n\r\nWARC/1.1\r\n"
    one, two = b"1 0 a\n" + " ".join(archives._V1).encode() + b"\n", b"2 0 a\n" + " ".join(archives._V2).encode() + b"\n"
    file = b"".join(
        [b"filedesc://a 0.0.0.0 20010203 text/plain %d\n" % len(one), one, b"\nhttp://a/ 1.2.3.4 20010203040506 text/html %d\n" % len(body), body]
        + [b"\nfiledesc://a 0.0.0.0 20010203 text/plain %d\n" % len(two), two, b"\nhttp://b/ 1.2.3.4 20010203 text/plain 200 - - 0 a 3\n", b"abc\n"]
    )
    records = list(archives.arc_records(file))
    names = [c.split()[0] for c in archives.RECORD.split(", ")]
    back = list(archives.warc_records(b"\r\n\r\n".join(archives.warc_bytes(dict(zip(names, r, strict=True))) for r in records)))
    assert back == records
    assert [(r[1], r[4], r[7]) for r in back] == [("response", "2001-02-03T04:05:06Z", 15), ("resource", "2001-02-03T00:00:00Z", 3)]
    with pytest.raises(ValueError):
        list(archives.arc_records(file[:-3]))


def test_warc_files_of_other_tools_are_read():
    # Made-up records: a revisit without a length, a folded header, a request, and odd letters in a header.
    def record(kind: str, block: bytes, *more: bytes) -> bytes:
        lines = [b"WARC/1.0", b"WARC-Type: " + kind.encode(), b"WARC-Record-ID: <urn:a>", b"WARC-Date: 2020-01-01T00:00:00Z", *more, b"Content-Length: %d" % len(block)]
        return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"

    head = b"HTTP/1.1 200 OK\r\n\r\n"
    file = [
        record("warcinfo", b"software: x\r\n"), record("request", b"GET / HTTP/1.1\r\n\r\n"),
        record("revisit", head, b"WARC-Payload-Digest: sha1:ABC", b"WARC-Target-URI: http://a/\r\n\tb"),
        record("revisit", b"", b"WARC-Target-URI: http://\xff/"), record("response", head + b"abc"),
    ]
    for content in (b"".join(file), b"".join(map(gzip.compress, file))):
        found = [(r[1], r[2], r[6], r[7], r[10]) for r in archives.warc_records(content)]
        assert [f[0] for f in found] == ["warcinfo", "request", "revisit", "revisit", "response"]
        assert found[2] == ("revisit", "http://a/ b", "ABC", None, b"")
        assert found[3] == ("revisit", "http://\ufffd/", None, None, b"")
        assert found[4] == ("response", None, archives.sha1_base32(b"abc"), 3, b"abc")
    with pytest.raises(ValueError):
        list(archives.warc_records(file[4][:-6]))
